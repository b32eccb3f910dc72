WITH citations AS (
    SELECT wiki_path, updated, unnest(list_distinct(sources)) AS source_file FROM {{wiki_front_matter}}
), changes AS (
    SELECT url, max(valid_from) AS changed_at FROM {{page_versions}} GROUP BY url
)
SELECT wiki_path, source_file, url, changed_at,
    CASE WHEN slug IS NULL THEN 'missing' WHEN is_error_page THEN 'error_page'
         WHEN updated IS NULL THEN 'undated' WHEN changed_at::DATE > updated THEN 'stale'
         ELSE 'current' END AS status
FROM citations
LEFT JOIN {{page_quality_flags}} ON source_file = slug || '.md'
LEFT JOIN changes USING (url)
