WITH monthly AS {{monthly_sales}}, years AS (
    SELECT geo_level, category_code, year, avg(sales) AS annual_avg,
        avg(sales) FILTER (month >= 10) AS q4_avg, max(sales) FILTER (month = 12) AS december,
        first(month ORDER BY sales DESC, month) AS peak_month
    FROM monthly
    GROUP BY ALL
    HAVING count(*) = 12 AND annual_avg > 0
), januaries AS (
    SELECT geo_level, category_code, year - 1 AS year, sales AS january FROM monthly WHERE month = 1
)
SELECT geo_level, category_code, year, annual_avg, (q4_avg - annual_avg) / annual_avg AS q4_uplift,
    december / annual_avg AS december_index,
    if(december > 0, (january - december) / december, NULL) AS next_january_pct, peak_month
FROM years
LEFT JOIN januaries USING (geo_level, category_code, year)
