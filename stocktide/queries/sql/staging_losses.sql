SELECT category_code, outcome, count(*) AS row_count, count(DISTINCT geo_level) AS areas,
    count(*) / sum(count(*)) OVER (PARTITION BY category_code) AS share
FROM {{classified_observations}}
GROUP BY category_code, outcome
