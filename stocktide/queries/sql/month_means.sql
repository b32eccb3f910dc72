-- Each series' mean per calendar month, and the mean of all its figures.
SELECT geo_level, category_code, month, count(*)::INT AS years, avg(sales) AS avg_sales,
    sum(sum(sales)) OVER series / sum(count(*)) OVER series AS typical
FROM {{monthly_sales}}
GROUP BY geo_level, category_code, month
WINDOW series AS (PARTITION BY geo_level, category_code)
