SELECT cell_value, error_data, time_slot_id, seasonally_adj, category_code, data_type_code, geo_level
FROM {{payload_decode}}
WHERE payload_id IN (SELECT payload_id FROM {{payload_validation}} WHERE is_current)
