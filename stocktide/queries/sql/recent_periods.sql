SELECT region_code,
    (row_number() OVER (
        PARTITION BY region_code
        ORDER BY period DESC, seasonally_adj NULLS LAST, sales_millions DESC NULLS LAST,
            month_over_month_pct DESC NULLS LAST
    ))::INT AS position,
    period, seasonally_adj, sales_millions, month_over_month_pct
FROM {{fact_sales}}
WHERE category_code = '448' AND data_type_code = 'SM'
QUALIFY position <= 5
