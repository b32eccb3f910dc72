SELECT geo_level, year, month, month_name, avg(sales_millions) AS avg_sales
FROM {{sales_slice}}
JOIN {{calendar_months}} USING (month)
GROUP BY ALL
