WITH gaps AS (
    SELECT geo_level, category_code, month_index + 1 AS first_month,
        lead(month_index) OVER (PARTITION BY geo_level, category_code ORDER BY month_index) - 1
            AS last_month
    FROM {{monthly_sales}}
    QUALIFY first_month <= last_month
), suppressed AS (
    SELECT * FROM {{classified_observations}}
    WHERE outcome = 'suppressed' AND data_type_code = 'SM' AND seasonally_adj = 'no'
)
SELECT gaps.geo_level, gaps.category_code,
    printf('%04d-%02d', first_month // 12, first_month % 12 + 1) AS gap_start,
    printf('%04d-%02d', last_month // 12, last_month % 12 + 1) AS gap_end,
    (last_month - first_month + 1)::INT AS months,
    count(DISTINCT month_index)::INT AS suppressed_months
FROM gaps
LEFT JOIN suppressed
    ON suppressed.geo_level = gaps.geo_level AND suppressed.category_code = gaps.category_code
   AND month_index BETWEEN first_month AND last_month
GROUP BY ALL
