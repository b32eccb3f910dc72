WITH headers AS (
    SELECT arrays[1] AS names, count(*) AS payloads, count(DISTINCT geo_level) AS areas,
        min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
        ['cell_value', 'error_data', 'time_slot_id', 'seasonally_adj', 'category_code',
         'data_type_code', 'time'] AS expected
    FROM {{parsed_responses}}
    WHERE status IN ('ok', 'empty')
    GROUP BY names
)
SELECT array_to_string(names, ',') AS header, payloads, areas, first_fetched, last_fetched,
    array_to_string(
        list_sort([field FOR field IN expected IF NOT list_contains(names, field)]), ','
    ) AS missing_fields,
    array_to_string(
        list_sort([field FOR field IN list_distinct(names)
                   IF NOT list_contains(expected || ['us', 'market'], field)]), ','
    ) AS extra_fields,
    list_unique(names) < len(names) AS has_repeat
FROM headers
