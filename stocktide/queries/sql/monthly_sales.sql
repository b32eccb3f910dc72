-- The unadjusted monthly figures, with their growth by the calendar.
WITH based AS (
    SELECT * EXCLUDE (seasonally_adj),
        max(sales) OVER (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS month_ago,
        max(sales) OVER (series RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING) AS year_ago
    FROM {{monthly_figures}}
    WHERE seasonally_adj = 'no'
    WINDOW series AS (PARTITION BY geo_level, category_code ORDER BY month_index)
)
SELECT * EXCLUDE (month_ago, year_ago),
    CASE WHEN month_ago > 0 THEN (sales - month_ago) / month_ago END AS mom_pct,
    CASE WHEN year_ago > 0 THEN (sales - year_ago) / year_ago END AS yoy_pct
FROM based
