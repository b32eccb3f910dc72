SELECT fact.*, year, month, quarter, season, category_name, region_name
FROM {{fact_sales}} AS fact
LEFT JOIN {{dim_date}} USING (period)
LEFT JOIN {{dim_category}} USING (category_code)
LEFT JOIN {{dim_region}} USING (region_code)
