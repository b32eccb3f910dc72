SELECT period, category_code, data_type_code, seasonally_adj, geo_level AS region_code,
    sales_millions, month_over_month_pct, year_over_year_pct
FROM {{rows_with_growth}}
