WITH texts AS (
    SELECT 'raw' AS section, slug || '.md' AS file_name, url, source_name, content
    FROM {{corpus_current}}
    UNION ALL
    SELECT 'wiki', wiki_path, NULL, NULL, body FROM wiki_pages
)
SELECT section, file_name, url, source_name,
    trim(
        ltrim([line FOR line IN split(content, chr(10)) IF regexp_matches(line, '^#{1,6} ')][1], '#'),
        ' ' || chr(9) || chr(13)
    ) AS heading,
    length(content)::INT AS chars
FROM texts
