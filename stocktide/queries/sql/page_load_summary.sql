WITH targets AS (SELECT url, min(source_name) AS source_name FROM scrape_targets GROUP BY url),
expected AS (
    SELECT *, unnest((SELECT list(DISTINCT run_date) FROM fetch_results)) AS run_date FROM targets
)
SELECT run_date, source_name, count(DISTINCT url) AS targets,
    count(*) FILTER (fetch_id IS NULL) AS not_fetched, count(fetch_id) AS attempts,
    count(*) FILTER (outcome = 'failed') AS failed, count(*) FILTER (outcome = 'empty') AS empty,
    count(page) AS loaded, coalesce(sum(length(page)), 0)::BIGINT AS chars_loaded
FROM expected
LEFT JOIN {{target_fetches}} USING (run_date, url, source_name)
GROUP BY run_date, source_name
