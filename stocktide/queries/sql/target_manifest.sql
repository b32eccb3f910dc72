WITH events AS (
    SELECT url, scraped_at AS moment, true AS gave_page FROM page_history
    UNION ALL
    SELECT url, fetched_at, outcome = 'loaded' FROM {{target_fetches}}
), dated AS (
    SELECT *, max(moment) FILTER (gave_page) OVER (PARTITION BY url) AS newest FROM events
)
SELECT url, source_name, max(newest) AS last_scraped,
    count(*) FILTER (moment > coalesce(newest, '-infinity')) AS misses_since,
    CASE WHEN last_scraped IS NULL THEN if(misses_since > 0, 'never_loaded', 'never_fetched')
         ELSE if(misses_since > 0, 'failing', 'current') END AS state
FROM (SELECT url, min(source_name) AS source_name FROM scrape_targets GROUP BY url)
LEFT JOIN dated USING (url)
GROUP BY url, source_name
