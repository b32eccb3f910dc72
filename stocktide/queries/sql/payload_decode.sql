WITH records AS (
    SELECT payload_id, geo_level, arrays[1] AS header,
        unnest(arrays[2:]) AS record, generate_subscripts(arrays[2:], 1) AS record_no
    FROM {{parsed_responses}}
), named AS (
    SELECT *, list_zip(header, record, true) AS pairs FROM records
)
SELECT payload_id, record_no::INT AS record_no, geo_level,
    [pair[2] FOR pair IN pairs IF pair[1] = 'cell_value'][-1] AS cell_value,
    [pair[2] FOR pair IN pairs IF pair[1] = 'error_data'][-1] AS error_data,
    coalesce(
        nullif([pair[2] FOR pair IN pairs IF pair[1] = 'time'][-1], ''),
        [pair[2] FOR pair IN pairs IF pair[1] = 'time_slot_id'][-1]
    ) AS time_slot_id,
    [pair[2] FOR pair IN pairs IF pair[1] = 'seasonally_adj'][-1] AS seasonally_adj,
    [pair[2] FOR pair IN pairs IF pair[1] = 'category_code'][-1] AS category_code,
    [pair[2] FOR pair IN pairs IF pair[1] = 'data_type_code'][-1] AS data_type_code
FROM named
