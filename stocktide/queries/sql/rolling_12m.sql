SELECT geo_level, category_code, period, sales AS sales_millions,
    (count(*) OVER last_twelve)::INT AS months_present,
    if(months_present = 12, avg(sales) OVER last_twelve, NULL) AS rolling_avg
FROM {{monthly_sales}}
WINDOW last_twelve AS (PARTITION BY geo_level, category_code ORDER BY month_index RANGE 11 PRECEDING)
