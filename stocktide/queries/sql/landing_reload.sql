WITH areas AS (
    SELECT geo_level FROM retail_observations UNION SELECT geo_level FROM feed_payloads
), earlier AS (
    SELECT geo_level, count(*) AS rows_before FROM retail_observations GROUP BY ALL
), later AS (
    SELECT geo_level, count(*) AS rows_after, max(time_slot_id) AS last_period
    FROM {{reloaded_observations}} GROUP BY ALL
), loaded AS (
    SELECT geo_level, payload_id FROM {{payload_validation}} WHERE is_current
)
SELECT geo_level,
    CASE WHEN payload_id IS NOT NULL THEN if(rows_before IS NULL, 'added', 'replaced')
         WHEN geo_level IN (SELECT geo_level FROM feed_payloads) THEN 'refused'
         ELSE 'untouched' END AS action,
    payload_id, coalesce(rows_before, 0) AS rows_before, coalesce(rows_after, 0) AS rows_after,
    last_period
FROM areas
LEFT JOIN earlier USING (geo_level)
LEFT JOIN later USING (geo_level)
LEFT JOIN loaded USING (geo_level)
