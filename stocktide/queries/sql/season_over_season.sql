WITH seasons AS (
    SELECT geo_level, category_code, ((month_index + 1) // 12)::INT AS season_year,
        ['Winter', 'Spring', 'Summer', 'Fall'][month % 12 // 3 + 1] AS season,
        count(*)::INT AS months_present, avg(sales) AS avg_sales
    FROM {{monthly_sales}}
    GROUP BY ALL
), year_before AS (
    SELECT geo_level, category_code, season_year + 1 AS season_year, season, avg_sales AS prior_avg
    FROM seasons
)
SELECT *, if(prior_avg > 0, (avg_sales - prior_avg) / prior_avg, NULL) AS change_pct
FROM seasons
LEFT JOIN year_before USING (geo_level, category_code, season_year, season)
