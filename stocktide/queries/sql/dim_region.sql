SELECT geo_level AS region_code, area_name AS region_name, 'Market' AS region_type
FROM market_areas
WHERE geo_level <> 'US'
UNION ALL
VALUES ('US', 'United States', 'National')
