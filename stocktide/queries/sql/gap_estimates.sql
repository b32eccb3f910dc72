WITH spans AS (
    SELECT geo_level, category_code, list(period) AS periods FROM {{monthly_sales}} GROUP BY ALL
)
SELECT geo_level, category_code, period, expected_sales
FROM {{expected_sales}}
JOIN spans USING (geo_level, category_code)
WHERE period BETWEEN list_min(periods) AND list_max(periods) AND NOT list_contains(periods, period)
