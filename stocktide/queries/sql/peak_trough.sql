SELECT geo_level,
    first(month ORDER BY avg_sales DESC, month) AS peak_month, max(avg_sales) AS peak_avg,
    first(month ORDER BY avg_sales, month) AS trough_month, min(avg_sales) AS trough_avg
FROM {{action_calendar}}
WHERE avg_sales IS NOT NULL
GROUP BY geo_level
