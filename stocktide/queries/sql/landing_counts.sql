SELECT 'retail_observations' AS table_name, count(*) AS row_count, count(*) > 0 AS has_rows
FROM retail_observations
UNION ALL
SELECT 'page_history', count(*), count(*) > 0 FROM page_history
