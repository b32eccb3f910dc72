WITH staged AS {{staged_rows}}, failing AS (
    SELECT 'period' AS column_name, * FROM staged WHERE period IS NULL
    UNION ALL SELECT 'category_code', * FROM staged WHERE category_code IS NULL
    UNION ALL SELECT 'sales_millions', * FROM staged WHERE sales_millions IS NULL
)
SELECT column_name, geo_level, category_code, data_type_code, seasonally_adj, period, cell_value,
    _loaded_at
FROM failing
