-- The raw table after a reload. Only the order of load times matters to what is built from it.
WITH loaded AS (SELECT *, TIMESTAMP 'infinity' AS _loaded_at FROM {{feed_load}})
SELECT * FROM retail_observations WHERE geo_level NOT IN (SELECT geo_level FROM loaded)
UNION ALL BY NAME
SELECT * FROM loaded
