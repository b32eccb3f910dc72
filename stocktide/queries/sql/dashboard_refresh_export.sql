WITH sales AS (
    SELECT *, try_cast(period[:4] AS INT) AS year, try_cast(period[-2:] AS INT) AS month
    FROM {{mart_incremental_refresh}}
    WHERE data_type_code = 'SM' AND seasonally_adj = 'no' AND month IS NOT NULL
)
SELECT request_id, geo_level, period, year, month, ceil(month / 3)::INT AS quarter,
    if(month BETWEEN 1 AND 12, ['Winter', 'Spring', 'Summer', 'Fall'][month % 12 // 3 + 1], 'Fall')
        AS season,
    coalesce(display_name, category_code) AS category_name,
    sales_millions, month_over_month_pct, year_over_year_pct
FROM dashboard_requests
JOIN sales ON region_code = geo_level
LEFT JOIN {{category_names}} USING (category_code)
WHERE list_contains(coalesce(category_codes, ['448', '4481']), category_code)
    AND year BETWEEN coalesce(year_min, 2019) AND coalesce(year_max, 2024)
