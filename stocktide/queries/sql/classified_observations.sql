-- Every raw row with its figure, and with what staging does to it.
SELECT *,
    CASE WHEN cell_value = 'Z' THEN 0
         WHEN regexp_full_match(cell_value, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *')
         THEN try_cast(cell_value AS DOUBLE) END AS sales_millions,
    CASE WHEN cell_value IS NULL THEN 'null_cell'
         WHEN cell_value IN ('(NA)', '(S)', '(D)', '(X)') THEN 'suppressed'
         WHEN coalesce(time_slot_id, '0') = '0' THEN 'no_period'
         WHEN sales_millions IS NULL THEN 'unreadable'
         ELSE 'kept' END AS outcome,
    CASE WHEN regexp_full_match(time_slot_id, '\d{4}-(0[1-9]|1[0-2])')
         THEN try_cast(time_slot_id[:4] AS INT) * 12 + try_cast(time_slot_id[6:] AS INT) - 1
         END AS month_index
FROM retail_observations
