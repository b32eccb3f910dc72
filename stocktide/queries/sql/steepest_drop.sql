WITH means AS {{month_means}}, changes AS (
    SELECT geo_level, category_code, this.month AS from_month, next.month AS to_month,
        this.avg_sales AS from_avg, next.avg_sales AS to_avg,
        (next.avg_sales - this.avg_sales) / this.avg_sales AS drop_pct,
        min(drop_pct) OVER (PARTITION BY geo_level, category_code) AS lowest
    FROM means AS this
    JOIN means AS next USING (geo_level, category_code)
    WHERE next.month = this.month % 12 + 1 AND this.avg_sales > 0
)
SELECT DISTINCT ON (geo_level, category_code) * EXCLUDE (lowest)
FROM changes
WHERE lowest < -1e-9 AND drop_pct <= lowest + 1e-9
ORDER BY from_month
