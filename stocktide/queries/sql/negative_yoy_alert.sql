WITH falling AS (
    SELECT *,
        month_index - row_number() OVER (PARTITION BY geo_level, category_code ORDER BY month_index)
            AS streak_id
    FROM {{monthly_sales}}
    WHERE yoy_pct < 0
)
SELECT geo_level, category_code, period, yoy_pct, min(period) OVER streak AS streak_start,
    (count(*) OVER streak)::INT AS streak_months
FROM falling
WINDOW streak AS (PARTITION BY geo_level, category_code, streak_id ORDER BY month_index)
QUALIFY streak_months >= 2
