-- The fact's rows, with how many calendar months back each growth base really lies.
SELECT *,
    (sales_millions - lag(sales_millions, 1) OVER series)
        / nullif(greatest(lag(sales_millions, 1) OVER series, 0), 0) AS month_over_month_pct,
    (sales_millions - lag(sales_millions, 12) OVER series)
        / nullif(greatest(lag(sales_millions, 12) OVER series, 0), 0) AS year_over_year_pct,
    month_index - lag(month_index, 1) OVER series AS mom_distance,
    month_index - lag(month_index, 12) OVER series AS yoy_distance
FROM {{staged_rows}}
WINDOW series AS (
    PARTITION BY geo_level, category_code, data_type_code, seasonally_adj
    ORDER BY period, _loaded_at, sales_millions NULLS LAST
)
