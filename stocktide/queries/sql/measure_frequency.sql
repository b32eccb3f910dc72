SELECT (row_number() OVER (ORDER BY count(*) DESC, data_type_code NULLS LAST))::INT AS position,
    data_type_code, count(*) AS row_count
FROM retail_observations
GROUP BY data_type_code
