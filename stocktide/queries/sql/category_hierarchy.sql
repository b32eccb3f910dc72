WITH codes AS (
    SELECT DISTINCT category_code AS code FROM {{staged_rows}} WHERE category_code <> ''
), placed AS (
    SELECT child.code AS category_code,
        arg_max(above.code, length(above.code)) FILTER (above.code <> child.code) AS parent_code,
        arg_min(above.code, length(above.code)) AS root_code,
        (count(*) - 1)::INT AS depth,
        string_agg(above.code, '>' ORDER BY length(above.code)) AS path
    FROM codes AS child
    JOIN codes AS above ON starts_with(child.code, above.code)
    GROUP BY child.code
)
SELECT *, NOT EXISTS (FROM placed AS below WHERE below.parent_code = placed.category_code) AS is_leaf
FROM placed
