SELECT geo_level, category_code, month, month_name, count(*) AS row_count,
    avg(sales_millions) AS avg_sales
FROM {{unadjusted_sales}}
LEFT JOIN {{calendar_months}} USING (month)
WHERE category_code IS NOT NULL AND year BETWEEN 2019 AND 2024
GROUP BY ALL
