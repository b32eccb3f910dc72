WITH extremes AS (
    SELECT category_code,
        first(month ORDER BY round(avg_sales, 9) DESC, month) AS peak,
        first(month ORDER BY round(avg_sales, 9), month) AS trough
    FROM {{month_means}}
    GROUP BY geo_level, category_code
    HAVING count(*) = 12
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY category_code, peak) AS same_peak,
        count(*) OVER (PARTITION BY category_code, trough) AS same_trough
    FROM extremes
)
SELECT category_code, count(*) AS areas,
    count(*) FILTER (peak IN (11, 12)) AS peak_fits,
    count(*) FILTER (trough IN (1, 2)) AS trough_fits,
    first(peak ORDER BY same_peak DESC, peak) AS usual_peak,
    first(trough ORDER BY same_trough DESC, trough) AS usual_trough
FROM counted
GROUP BY category_code
