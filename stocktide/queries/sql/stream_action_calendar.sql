SELECT geo_level, month, month_name, count(*) AS row_count, avg(sales_millions) AS avg_sales,
    coalesce(action, 'Normal') AS action
FROM {{sales_slice}}
LEFT JOIN {{calendar_months}} USING (month)
GROUP BY geo_level, month, month_name, action
