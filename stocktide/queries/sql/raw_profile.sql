SELECT geo_level, count(*) AS row_count, min(time_slot_id) AS first_period,
    max(time_slot_id) AS last_period, count(DISTINCT category_code) AS categories
FROM retail_observations
GROUP BY geo_level
