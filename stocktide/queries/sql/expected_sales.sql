-- Each year's median level times each month's median share, from at least three positive figures.
WITH positive AS (
    SELECT * FROM {{monthly_sales}} WHERE sales > 0
), shares AS (
    SELECT *, sales / median(sales) OVER series_year AS share
    FROM positive
    WINDOW series_year AS (PARTITION BY geo_level, category_code, year)
    QUALIFY count(*) OVER series_year >= 3
), usual AS (
    SELECT geo_level, category_code, month, median(share) AS usual_share
    FROM shares
    GROUP BY ALL
    HAVING count(*) >= 3
), levels AS (
    SELECT geo_level, category_code, year, median(sales / usual_share) AS level
    FROM positive
    JOIN usual USING (geo_level, category_code, month)
    GROUP BY ALL
    HAVING count(*) >= 3
)
SELECT geo_level, category_code, printf('%04d-%02d', year, month) AS period,
    level * usual_share AS expected_sales
FROM levels
JOIN usual USING (geo_level, category_code)
