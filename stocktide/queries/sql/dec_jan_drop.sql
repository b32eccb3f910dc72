WITH means AS {{action_calendar}}
SELECT geo_level, unnest(['December', 'January']) AS month_label,
    unnest([december.avg_sales, january.avg_sales]) AS avg_sales,
    (january.avg_sales - december.avg_sales) / nullif(december.avg_sales, 0) AS drop_pct
FROM means AS december
JOIN means AS january USING (geo_level)
WHERE december.month = 12 AND january.month = 1
