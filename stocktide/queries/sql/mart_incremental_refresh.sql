WITH reloaded AS {{reloaded_observations}}
SELECT * FROM (WITH retail_observations AS (FROM reloaded) FROM {{fact_sales}})
