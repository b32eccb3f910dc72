WITH stored AS {{corpus_current}}, winners AS (
    SELECT DISTINCT ON (slug) *
    FROM (
        SELECT *, true AS was_stored FROM stored
        UNION ALL BY NAME
        SELECT *, false AS was_stored FROM {{stream_page_append}} JOIN {{url_slugs}} USING (url)
    )
    ORDER BY scraped_at DESC, url DESC, content DESC, source_name DESC, was_stored DESC
)
SELECT slug, winners.url, winners.source_name, winners.content, winners.scraped_at,
    CASE WHEN stored.slug IS NULL THEN 'inserted' WHEN was_stored THEN 'kept'
         WHEN stored.content = winners.content THEN 'refreshed' ELSE 'updated' END AS change
FROM winners
LEFT JOIN stored USING (slug)
