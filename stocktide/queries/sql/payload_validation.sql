WITH sized AS (
    SELECT *, len(arrays[1]) AS header_size, [len(record) FOR record IN arrays[2:]] AS sizes
    FROM {{parsed_responses}}
)
SELECT payload_id, geo_level, status,
    len(sizes) AS records,
    len([size FOR size IN sizes IF size < header_size]) AS short_records,
    len([size FOR size IN sizes IF size > header_size]) AS long_records,
    status = 'ok' AND row_number() OVER (
        PARTITION BY geo_level, status ORDER BY fetched_at DESC, payload_id DESC
    ) = 1 AS is_current
FROM sized
