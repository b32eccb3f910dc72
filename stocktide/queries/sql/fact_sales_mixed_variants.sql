SELECT period, category_code, data_type_code, seasonally_adj, geo_level AS region_code,
    sales_millions,
    (sales_millions - lag(sales_millions, 1) OVER series)
        / nullif(greatest(lag(sales_millions, 1) OVER series, 0), 0) AS month_over_month_pct,
    (sales_millions - lag(sales_millions, 12) OVER series)
        / nullif(greatest(lag(sales_millions, 12) OVER series, 0), 0) AS year_over_year_pct
FROM {{staged_rows}}
WINDOW series AS (
    PARTITION BY geo_level, category_code, data_type_code
    ORDER BY period, seasonally_adj NULLS LAST, _loaded_at, sales_millions NULLS LAST
)
