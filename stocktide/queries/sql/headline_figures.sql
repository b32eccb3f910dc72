-- The headline figures of each slice in the caller's `slices (slice_id, month, sales_millions)`.
WITH overall AS (
    SELECT slice_id, count(*) AS row_count, avg(sales_millions) AS avg_sales,
        avg(sales_millions) FILTER (month BETWEEN 10 AND 12) AS q4_avg
    FROM slices GROUP BY slice_id
), means AS (
    SELECT slice_id, month, avg(sales_millions) AS mean FROM slices GROUP BY ALL
), year_end AS (
    SELECT slice_id, december.mean AS dec_avg, january.mean AS jan_avg
    FROM means AS december JOIN means AS january USING (slice_id)
    WHERE december.month = 12 AND january.month = 1
), extremes AS (
    SELECT slice_id, first(month ORDER BY mean DESC, month) AS peak_month,
        first(month ORDER BY mean, month) AS trough_month
    FROM means WHERE mean IS NOT NULL GROUP BY slice_id
)
SELECT slice_id, row_count, avg_sales, dec_avg, jan_avg,
    (jan_avg - dec_avg) / nullif(dec_avg, 0) AS dec_jan_pct,
    if(avg_sales > 0, (q4_avg - avg_sales) / avg_sales, 0) AS q4_uplift,
    peak_month, trough_month
FROM overall
LEFT JOIN year_end USING (slice_id)
LEFT JOIN extremes USING (slice_id)
