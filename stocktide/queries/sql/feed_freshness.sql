WITH responses AS (
    SELECT *, bool_and(status <> 'ok') OVER (
        PARTITION BY geo_level ORDER BY fetched_at DESC, payload_id DESC
    ) AS is_refused_since
    FROM {{parsed_responses}}
)
SELECT geo_level, count(*) AS responses, max(fetched_at) AS last_fetched,
    max(fetched_at) FILTER (status = 'ok') AS last_usable,
    count(*) FILTER (is_refused_since) AS refused_since,
    (last_fetched::DATE - last_usable::DATE)::INT AS days_behind
FROM responses
GROUP BY geo_level
