SELECT DISTINCT ON (slug) slug, url, source_name, content, scraped_at
FROM page_history
JOIN {{url_slugs}} USING (url)
ORDER BY scraped_at DESC, url DESC, content DESC, source_name DESC
