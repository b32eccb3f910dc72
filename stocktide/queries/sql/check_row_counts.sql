WITH landed AS (
    SELECT geo_level, count(*) AS landed_rows FROM {{feed_load}} GROUP BY ALL
), staged AS (
    SELECT geo_level, count(*) AS staged_rows FROM {{stage_observations}} GROUP BY ALL
), fact AS (
    SELECT region_code AS geo_level, count(*) AS fact_rows, count(category_name) AS star_rows
    FROM {{fact_sales}} LEFT JOIN {{dim_category}} USING (category_code)
    GROUP BY ALL
), counts (check_name, geo_level, expected_rows, actual_rows) AS (
    SELECT 'landed_equals_fetched', geo_level, records, coalesce(landed_rows, 0)
    FROM {{payload_validation}} LEFT JOIN landed USING (geo_level)
    WHERE is_current
    UNION ALL
    SELECT 'fact_equals_staging', geo_level, staged_rows, coalesce(fact_rows, 0)
    FROM staged LEFT JOIN fact USING (geo_level)
    UNION ALL
    SELECT 'star_equals_fact', geo_level, fact_rows, star_rows FROM fact
)
SELECT *, expected_rows = actual_rows AS passed FROM counts
