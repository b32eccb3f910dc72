SELECT url, slug, count(*) OVER (PARTITION BY slug) AS urls_sharing
FROM {{url_slugs}}
WHERE url IN (SELECT url FROM scrape_targets)
