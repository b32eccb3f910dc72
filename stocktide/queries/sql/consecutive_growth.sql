-- Every month with its year-over-year growth and that of the month before.
SELECT geo_level, category_code, period, yoy_pct,
    max(yoy_pct) OVER (
        PARTITION BY geo_level, category_code ORDER BY month_index
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING
    ) AS prior_yoy_pct
FROM {{monthly_sales}}
