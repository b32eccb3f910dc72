-- Each response once, with its status and, unless it failed or is invalid, its arrays.
WITH typed AS (
    SELECT DISTINCT *, CASE WHEN http_status < 400 AND json_valid(body) THEN body END AS document
    FROM feed_payloads
), parsed AS (
    SELECT *,
        CASE WHEN json_type(document) = 'ARRAY'
              AND list_distinct(json_type(document, '$[*]')) = ['ARRAY']
             THEN from_json(document, '[["VARCHAR"]]') END AS arrays
    FROM typed
)
SELECT payload_id, geo_level, fetched_at, arrays,
    CASE WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
         WHEN arrays IS NULL THEN 'invalid'
         WHEN len(arrays) = 1 THEN 'empty'
         ELSE 'ok' END AS status
FROM parsed
