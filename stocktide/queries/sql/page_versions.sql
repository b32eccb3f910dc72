WITH scrapes AS (
    SELECT url, scraped_at, max(content) AS content FROM page_history GROUP BY ALL
), runs AS (
    SELECT url, min(scraped_at) AS valid_from, count(*) AS scrapes, length(content)::INT AS chars
    FROM (
        SELECT *, row_number() OVER (PARTITION BY url ORDER BY scraped_at)
            - row_number() OVER (PARTITION BY url, content ORDER BY scraped_at) AS run
        FROM scrapes
    )
    GROUP BY url, content, run
)
SELECT url, (row_number() OVER in_time)::INT AS version, valid_from,
    lead(valid_from) OVER in_time AS valid_to, scrapes, chars
FROM runs
WINDOW in_time AS (PARTITION BY url ORDER BY valid_from)
