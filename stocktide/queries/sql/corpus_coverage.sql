SELECT count(*) AS pages,
    count(DISTINCT nullif(lower(regexp_extract(url, '://([^/?#:]*)', 1)), '')) AS sites,
    pages >= 15 AND sites >= 3 AS passed
FROM {{corpus_current}}
