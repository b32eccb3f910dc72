SELECT geo_level, category_code, period, sales AS sales_millions, expected_sales,
    sales / expected_sales AS multiple,
    CASE WHEN multiple > 1 THEN 'high' ELSE 'low' END AS direction
FROM {{monthly_sales}}
JOIN {{expected_sales}} USING (geo_level, category_code, period)
WHERE multiple NOT BETWEEN 1 / 3 - 1e-9 AND 3 + 1e-9
