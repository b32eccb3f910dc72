-- The fact's unadjusted sales rows with their year and month, stray months included.
SELECT * RENAME (region_code AS geo_level), period[:4]::INT AS year, period[-2:]::INT AS month
FROM {{fact_sales}}
WHERE data_type_code = 'SM' AND seasonally_adj = 'no'
