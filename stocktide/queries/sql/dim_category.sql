SELECT category_code, coalesce(display_name, category_code) AS category_name
FROM (SELECT DISTINCT category_code FROM {{staged_rows}})
LEFT JOIN {{category_names}} USING (category_code)
