WITH reloaded AS {{reloaded_observations}},
earlier AS {{inventory_plan}},
later AS (WITH retail_observations AS (FROM reloaded) FROM {{inventory_plan}})
SELECT geo_level, category_code, month, later.seasonal_index, later.baseline, later.planned_sales,
    later.risk, later.action, later.order_by, later.pull_receipts,
    earlier.planned_sales AS old_planned_sales, earlier.risk AS old_risk,
    earlier.pull_receipts AS old_pull_receipts,
    CASE WHEN earlier.action IS NULL THEN 'added'
         WHEN later.action IS NULL THEN 'removed'
         WHEN geo_level IN (SELECT geo_level FROM {{parsed_responses}} WHERE status = 'ok')
             THEN 'replanned'
         ELSE 'kept' END AS change
FROM later FULL JOIN earlier USING (geo_level, category_code, month)
