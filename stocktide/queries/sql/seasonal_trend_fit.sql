WITH centred AS (
    SELECT geo_level, category_code, month_index - avg(month_index) OVER like_months AS t,
        ln(sales) - avg(ln(sales)) OVER like_months AS y
    FROM {{monthly_sales}}
    WHERE sales > 0
    WINDOW like_months AS (PARTITION BY geo_level, category_code, month)
), fitted AS (
    SELECT *, sum(t * y) OVER series / sum(t * t) OVER series AS slope
    FROM centred
    WINDOW series AS (PARTITION BY geo_level, category_code)
    QUALIFY count(*) OVER series >= 24
)
SELECT geo_level, category_code, count(*)::INT AS months, exp(12 * max(slope)) AS annual_growth_factor,
    exp(sqrt(avg((y - slope * t) ** 2))) AS error_factor
FROM fitted
GROUP BY ALL
