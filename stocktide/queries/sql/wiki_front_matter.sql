WITH split_up AS (
    SELECT wiki_path, [rtrim(line, ' ' || chr(9) || chr(13)) FOR line IN split(body, chr(10))] AS lines
    FROM wiki_pages
), fenced AS (
    SELECT wiki_path, if(lines[1] = '---', lines[2:list_position(lines[2:], '---')], NULL) AS block
    FROM split_up
), fields AS (
    SELECT *,
        trim([line[7:] FOR line IN block IF starts_with(line, 'title:')][1], ' ') AS title,
        trim([line[9:] FOR line IN block IF starts_with(line, 'updated:')][1], ' ') AS updated,
        [regexp_extract(line, '^ *- +(.*)$', 1)
         FOR line IN block[list_position(block, 'sources:') + 1:]] AS items
    FROM fenced
)
SELECT wiki_path, block IS NOT NULL AS has_front_matter, nullif(title, '') AS title,
    if(regexp_full_match(updated, '\d{4}-\d\d-\d\d'), try_cast(updated AS DATE), NULL) AS updated,
    coalesce(items[:list_position(items || [''], '') - 1], []) AS sources
FROM fields
