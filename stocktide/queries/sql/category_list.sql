SELECT * FROM {{dim_category}} ORDER BY category_name NULLS LAST, category_code
