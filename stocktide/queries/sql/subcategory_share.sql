WITH monthly AS {{monthly_sales}}, parents AS (
    SELECT geo_level, category_code AS parent_code, period, sales AS parent FROM monthly
)
SELECT geo_level, category_code, year, parent_code, count(*)::INT AS months,
    sum(sales) AS child_sales, sum(parent) AS parent_sales,
    if(parent_sales > 0, child_sales / parent_sales, NULL) AS share
FROM monthly
JOIN {{category_hierarchy}} USING (category_code)
JOIN parents USING (geo_level, parent_code, period)
GROUP BY geo_level, category_code, year, parent_code
