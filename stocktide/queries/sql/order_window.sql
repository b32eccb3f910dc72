SELECT DISTINCT ON (geo_level, category_code)
    geo_level, category_code, month AS peak_month, avg_sales AS peak_avg,
    make_date(2026, month, 1) AS peak_start, peak_start - 56 AS order_from, peak_start - 42 AS order_by
FROM {{month_means}}
ORDER BY avg_sales DESC, month
