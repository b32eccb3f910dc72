WITH listed AS (
    SELECT *, category_code IN ('448', '4481') AS is_clothing,
        row_number() OVER (PARTITION BY geo_level ORDER BY category_name, category_code) AS place
    FROM (SELECT DISTINCT geo_level, category_code FROM {{staged_rows}})
    JOIN {{dim_category}} USING (category_code)
)
SELECT geo_level, category_code, category_name, place::INT AS position,
    is_clothing OR (place <= 2 AND NOT bool_or(is_clothing) OVER (PARTITION BY geo_level)) AS selected
FROM listed
