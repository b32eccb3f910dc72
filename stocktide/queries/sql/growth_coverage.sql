SELECT region_code, count(*) AS total_rows,
    count(*) FILTER (month_over_month_pct IS NOT NULL) AS rows_with_mom,
    count(*) FILTER (year_over_year_pct IS NOT NULL) AS rows_with_yoy
FROM {{fact_sales}}
GROUP BY region_code
