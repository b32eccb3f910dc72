SELECT slug, url, length(content)::INT AS chars, chars < 500 AS is_short,
    regexp_matches(content, '(?i)not(hing)? found') AS is_error_page,
    count(*) OVER (PARTITION BY content) AS copies, copies > 1 AS is_duplicate
FROM {{corpus_current}}
