-- Each fetch of a target once, with its source, its page and its outcome.
SELECT DISTINCT fetch_id, run_date, url, source_name, fetched_at,
    CASE WHEN error IS NOT NULL THEN NULL WHEN markdown <> '' THEN markdown
         WHEN content <> '' THEN content END AS page,
    CASE WHEN error IS NOT NULL THEN 'failed' WHEN page IS NULL THEN 'empty' ELSE 'loaded' END
        AS outcome
FROM fetch_results
JOIN (SELECT url, min(source_name) AS source_name FROM scrape_targets GROUP BY url) USING (url)
