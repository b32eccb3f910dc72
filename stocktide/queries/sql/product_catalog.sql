WITH pages AS (
    SELECT *, regexp_extract_all(content, '\[[^\[\]]*\]\([^)\n]*\)') AS links FROM {{corpus_current}}
), links AS (
    SELECT slug, source_name, scraped_at, unnest(links) AS link,
        generate_subscripts(links, 1) AS link_no
    FROM pages
), listings AS (
    SELECT *, link[2:strpos(link, ']') - 1] AS label,
        split_part(link[strpos(link, ']') + 2:-2], ' ', 1) AS product_url,
        trim(regexp_replace(split_part(label, '**', 2), '[ \t-\r]+', ' ', 'g'), ' ') AS product_name,
        try_cast(replace(regexp_extract(label, '\$([0-9]+(,[0-9]{3})*(\.[0-9]+)?)', 1), ',', '')
            AS DOUBLE) AS price
    FROM links
    WHERE len(string_split(label, '**')) > 2
)
SELECT product_url, product_name, price, source_name,
    count(DISTINCT slug) OVER (PARTITION BY product_url) AS pages
FROM listings
WHERE product_url <> '' AND product_name <> '' AND price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_url ORDER BY scraped_at DESC, slug DESC, link_no) = 1
