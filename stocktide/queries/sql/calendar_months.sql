-- The twelve months with their names and inventory actions.
SELECT month::INT AS month, strftime(make_date(2000, month, 1), '%b') AS month_name,
    CASE WHEN month <= 2 THEN 'Markdown Window'
         WHEN month <= 7 THEN 'Normal'
         WHEN month <= 10 THEN 'Build Inventory'
         ELSE 'Peak Season' END AS action
FROM range(1, 13) AS months (month)
