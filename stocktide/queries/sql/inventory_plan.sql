WITH recent AS (
    SELECT geo_level, category_code, max(period) AS period,
        arg_max(rolling_avg, period) FILTER (rolling_avg IS NOT NULL) AS baseline
    FROM {{rolling_12m}}
    GROUP BY ALL
)
SELECT geo_level, category_code, month, seasonal_index, baseline,
    baseline * seasonal_index AS planned_sales,
    CASE WHEN abs(seasonal_index - 1) <= 0.1 + 1e-9 THEN 'balanced'
         WHEN seasonal_index > 1 THEN 'understock' ELSE 'overstock' END AS risk,
    action, make_date(2026, month, 1) - 42 AS order_by, streak_months IS NOT NULL AS pull_receipts
FROM {{seasonal_index}}
JOIN {{calendar_months}} USING (month)
JOIN recent USING (geo_level, category_code)
LEFT JOIN {{negative_yoy_alert}} USING (geo_level, category_code, period)
WHERE seasonal_index IS NOT NULL
