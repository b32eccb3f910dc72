-- The slug of every URL that is a target or in the history.
SELECT url,
    array_to_string(regexp_extract_all(regexp_replace(url, 'https?://', '', 'g'), '[A-Za-z0-9]+'), '_')[:100]
        AS slug
FROM (SELECT url FROM scrape_targets UNION SELECT url FROM page_history)
