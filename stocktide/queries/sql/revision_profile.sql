WITH revised AS (
    SELECT date_diff('month', try_strptime(period, '%Y-%m'), date_trunc('month', fetched_at)) AS age,
        [
            CASE WHEN cell = 'Z' THEN 0
                 WHEN regexp_full_match(cell, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *')
                 THEN try_cast(cell AS DOUBLE) END
            FOR cell IN [old_value, new_value]
        ] AS figures,
        CASE WHEN figures[1] > 0 THEN (figures[2] - figures[1]) / figures[1] END AS shift
    FROM {{feed_revisions}}
    JOIN (SELECT DISTINCT payload_id, fetched_at FROM feed_payloads) USING (payload_id)
    WHERE data_type_code = 'SM' AND seasonally_adj = 'no'
      AND regexp_full_match(period, '\d{4}-(0[1-9]|1[0-2])')
)
SELECT age::INT AS months_old, count(*) AS revisions, count(*) FILTER (shift > 0) AS upward,
    avg(shift) AS mean_shift, avg(abs(shift)) AS mean_size, max(abs(shift)) AS max_size
FROM revised
WHERE shift IS NOT NULL
GROUP BY ALL
