WITH staging AS {{stage_observations}},
fact AS {{fact_sales}},
dimension_keys AS (
    SELECT DISTINCT 'dim_date' AS model, 'period' AS column_name, period AS key FROM staging
    UNION ALL SELECT 'dim_category', 'category_code', category_code FROM {{dim_category}}
    UNION ALL SELECT 'dim_region', 'region_code', region_code FROM {{dim_region}}
), results (model, column_name, check_name, failures) AS (
    SELECT 'staging', 'period', 'not_null', count(*) - count(period) FROM staging
    UNION ALL SELECT 'staging', 'category_code', 'not_null', count(*) - count(category_code) FROM staging
    UNION ALL SELECT 'staging', 'sales_millions', 'not_null', count(*) - count(sales_millions) FROM staging
    UNION ALL SELECT 'fact_sales', 'period', 'not_null', count(*) - count(period) FROM fact
    UNION ALL SELECT 'fact_sales', 'category_code', 'not_null', count(*) - count(category_code) FROM fact
    UNION ALL SELECT 'fact_sales', 'sales_millions', 'not_null', count(*) - count(sales_millions) FROM fact
    UNION ALL
    SELECT 'fact_sales', 'period', 'relationships', count(period)
    FROM fact ANTI JOIN dimension_keys ON model = 'dim_date' AND key = period
    UNION ALL
    SELECT 'fact_sales', 'category_code', 'relationships', count(category_code)
    FROM fact ANTI JOIN dimension_keys ON model = 'dim_category' AND key = category_code
    UNION ALL
    SELECT model, column_name, unnest(['not_null', 'unique']),
        unnest([coalesce(sum(copies) FILTER (key IS NULL), 0), count(key) FILTER (copies > 1)])
    FROM (VALUES ('dim_date', 'period'), ('dim_category', 'category_code'), ('dim_region', 'region_code'))
        AS declared (model, column_name)
    LEFT JOIN (SELECT *, count(*) AS copies FROM dimension_keys GROUP BY ALL) USING (model, column_name)
    GROUP BY model, column_name
)
SELECT model, column_name, check_name, failures::BIGINT AS failures, failures = 0 AS passed
FROM results
