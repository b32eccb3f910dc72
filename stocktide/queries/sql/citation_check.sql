SELECT wiki_path, count(source_file)::INT AS cited, count(url)::INT AS found,
    cited - found AS missing, found >= 3 AS passed
FROM wiki_pages
LEFT JOIN {{wiki_source_audit}} USING (wiki_path)
GROUP BY wiki_path
