SELECT geo_level, category_code, data_type_code, seasonally_adj, count(*) AS row_count,
    count(month_over_month_pct) FILTER (mom_distance IS DISTINCT FROM 1) AS mom_misaligned,
    count(year_over_year_pct) FILTER (yoy_distance IS DISTINCT FROM 12) AS yoy_misaligned
FROM {{rows_with_growth}}
GROUP BY ALL
HAVING mom_misaligned > 0 OR yoy_misaligned > 0
