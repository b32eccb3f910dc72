WITH requests AS (
    SELECT *, list_distinct(coalesce(category_codes, ['448', '4481'])) AS codes
    FROM dashboard_requests
), slices AS (
    SELECT request_id AS slice_id, month, sales_millions
    FROM (SELECT *, unnest(codes) AS category_code FROM requests)
    JOIN {{unadjusted_sales}} USING (geo_level, category_code)
    WHERE year BETWEEN coalesce(year_min, 2019) AND coalesce(year_max, 2024)
)
SELECT request_id,
    CASE WHEN len(codes) = 0 THEN 'no_categories' WHEN slice_id IS NULL THEN 'no_data' ELSE 'ok' END
        AS status,
    coalesce(row_count, 0) AS row_count, avg_sales, dec_jan_pct, q4_uplift, peak_month, trough_month
FROM requests
LEFT JOIN {{headline_figures}} ON slice_id = request_id
