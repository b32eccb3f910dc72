-- The winning figure of every area, category, measure, adjustment variant and real month.
SELECT DISTINCT ON (geo_level, category_code, data_type_code, seasonally_adj, month_index)
    geo_level, category_code, data_type_code, seasonally_adj, period, month_index,
    (month_index // 12)::INT AS year, (month_index % 12 + 1)::INT AS month, sales_millions AS figure
FROM {{staged_rows}}
WHERE outcome = 'kept' AND category_code IS NOT NULL AND month_index IS NOT NULL
ORDER BY _loaded_at DESC, sales_millions DESC
