WITH adjusted AS (
    SELECT geo_level, category_code, period, sales AS adjusted_sales
    FROM {{monthly_figures}}
    WHERE seasonally_adj = 'yes' AND sales > 0
), factors AS (
    SELECT geo_level, category_code, month, count(*)::INT AS years,
        avg(sales / adjusted_sales) AS implied_factor
    FROM {{monthly_sales}}
    JOIN adjusted USING (geo_level, category_code, period)
    GROUP BY ALL
)
SELECT factors.*, seasonal_index
FROM factors
JOIN {{seasonal_index}} USING (geo_level, category_code, month)
