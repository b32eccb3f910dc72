WITH retail_observations AS (SELECT *, TIMESTAMP 'epoch' AS _loaded_at FROM {{feed_load}})
SELECT * FROM {{fact_sales}}
