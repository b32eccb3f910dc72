SELECT geo_level, category_code, year, ((month + 2) // 3)::INT AS quarter,
    sum(sales) AS total_sales, count(*)::INT AS months_present
FROM {{monthly_sales}}
GROUP BY ALL
