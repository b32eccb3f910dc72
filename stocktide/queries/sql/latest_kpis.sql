SELECT DISTINCT ON (geo_level, category_name)
    geo_level, category_name, period, sales_millions, month_over_month_pct, year_over_year_pct
FROM {{sales_slice}}
ORDER BY period DESC, sales_millions DESC NULLS LAST, month_over_month_pct DESC NULLS LAST,
    year_over_year_pct DESC NULLS LAST
