SELECT 'dim_date' AS dimension, count(DISTINCT period) AS row_count, min(period) AS min_key,
    max(period) AS max_key
FROM {{stage_observations}}
UNION ALL
SELECT 'dim_category', count(*), min(category_code), max(category_code) FROM {{dim_category}}
UNION ALL
SELECT 'dim_region', count(*), min(region_code), max(region_code) FROM {{dim_region}}
