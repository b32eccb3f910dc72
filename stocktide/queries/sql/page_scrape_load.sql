SELECT url, source_name, content, scraped_at, slug
FROM (FROM page_history UNION ALL BY NAME FROM {{stream_page_append}})
JOIN {{url_slugs}} USING (url)
