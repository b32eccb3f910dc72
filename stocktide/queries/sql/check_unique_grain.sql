SELECT geo_level, category_code, data_type_code, seasonally_adj, period,
    count(*) AS row_count, count(DISTINCT _loaded_at) AS loads,
    count(DISTINCT sales_millions) AS distinct_values,
    min(sales_millions) AS min_sales, max(sales_millions) AS max_sales
FROM {{staged_rows}}
WHERE geo_level || category_code || data_type_code || seasonally_adj || period IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
