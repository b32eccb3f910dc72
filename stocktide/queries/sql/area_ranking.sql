WITH annual AS (
    SELECT category_code, year, geo_level, sum(sales) AS annual_sales
    FROM {{monthly_sales}}
    WHERE geo_level <> 'US'
    GROUP BY ALL
    HAVING count(*) = 12 AND annual_sales > 0
)
SELECT *, row_number() OVER ranking AS position, annual_sales / sum(annual_sales) OVER league AS share,
    sum(annual_sales) OVER ranking / sum(annual_sales) OVER league AS cumulative_share
FROM annual
WINDOW league AS (PARTITION BY category_code, year),
    ranking AS (PARTITION BY category_code, year ORDER BY annual_sales DESC, geo_level)
