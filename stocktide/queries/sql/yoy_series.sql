SELECT geo_level, category_name, period, year_over_year_pct
FROM {{sales_slice}}
WHERE year_over_year_pct IS NOT NULL
