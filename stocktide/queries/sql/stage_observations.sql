SELECT geo_level, period, category_code, data_type_code, seasonally_adj, error_data,
    sales_millions, _loaded_at
FROM {{staged_rows}}
