SELECT fetch_id, url, source_name, page AS content, fetched_at AS scraped_at
FROM {{target_fetches}}
WHERE outcome = 'loaded'
