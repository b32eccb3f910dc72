WITH cells AS (
    SELECT payload_id AS source_id, time_slot_id AS period, category_code, data_type_code,
        seasonally_adj, cell_value
    FROM {{payload_decode}}
    WHERE time_slot_id <> '0' AND category_code IS NOT NULL AND data_type_code IS NOT NULL
      AND seasonally_adj IS NOT NULL
    QUALIFY record_no = max(record_no) OVER (
        PARTITION BY payload_id, time_slot_id, category_code, data_type_code, seasonally_adj
    )
), pairs AS (
    SELECT payload_id, geo_level,
        lag(payload_id) OVER (PARTITION BY geo_level ORDER BY fetched_at, payload_id)
            AS previous_payload_id
    FROM {{parsed_responses}}
    WHERE status = 'ok'
    QUALIFY previous_payload_id IS NOT NULL
), earlier AS (
    SELECT * FROM pairs JOIN cells ON source_id = previous_payload_id
), later AS (
    SELECT * FROM pairs JOIN cells ON source_id = payload_id
)
SELECT payload_id, period, category_code, data_type_code, seasonally_adj, geo_level,
    previous_payload_id,
    CASE WHEN earlier.source_id IS NULL THEN 'added'
         WHEN later.source_id IS NULL THEN 'removed'
         WHEN earlier.cell_value IS DISTINCT FROM later.cell_value THEN 'revised' END AS change,
    earlier.cell_value AS old_value, later.cell_value AS new_value
FROM earlier
FULL JOIN later USING (
    payload_id, geo_level, previous_payload_id, period, category_code, data_type_code, seasonally_adj
)
WHERE change IS NOT NULL
