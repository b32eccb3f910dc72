WITH monthly AS {{monthly_sales}}, nation AS (
    SELECT category_code, period, yoy_pct AS national_yoy_pct FROM monthly WHERE geo_level = 'US'
)
SELECT geo_level, category_code, period, yoy_pct, national_yoy_pct,
    CASE WHEN national_yoy_pct IS NULL THEN 'no_benchmark'
         WHEN national_yoy_pct < 0 THEN if(yoy_pct < 0, 'category_off', 'local_strength')
         ELSE if(yoy_pct < 0, 'local_weakness', 'healthy') END AS signal
FROM monthly
LEFT JOIN nation USING (category_code, period)
WHERE geo_level <> 'US' AND yoy_pct IS NOT NULL
