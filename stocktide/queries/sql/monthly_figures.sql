-- The winning sales figure of every area, category, adjustment variant and real month.
SELECT * EXCLUDE (data_type_code) RENAME (figure AS sales)
FROM {{winning_figures}}
WHERE data_type_code = 'SM'
