WITH listed AS (
    SELECT * FROM {{monthly_sales}} JOIN market_areas USING (geo_level) WHERE geo_level <> 'US'
)
SELECT 'region' AS level, coalesce(parent_region, 'Unassigned') AS region_name, category_code,
    period, sum(sales) AS total_sales, count(*) AS areas
FROM listed GROUP BY ALL
UNION ALL
SELECT 'national', 'United States', category_code, period, sum(sales), count(*)
FROM listed GROUP BY ALL
