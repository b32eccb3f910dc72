WITH staged AS (
    SELECT *, [geo_level, category_code, data_type_code, seasonally_adj] AS series
    FROM {{staged_rows}}
), figures AS (
    SELECT series, month_index,
        first(sales_millions ORDER BY _loaded_at DESC, sales_millions DESC) AS base
    FROM staged
    WHERE sales_millions IS NOT NULL
    GROUP BY ALL
    HAVING base > 0
)
SELECT period, category_code, data_type_code, seasonally_adj, geo_level AS region_code,
    sales_millions,
    (sales_millions - last_month.base) / last_month.base AS month_over_month_pct,
    (sales_millions - last_year.base) / last_year.base AS year_over_year_pct
FROM staged
LEFT JOIN figures AS last_month
    ON last_month.series IS NOT DISTINCT FROM staged.series
   AND last_month.month_index = staged.month_index - 1
LEFT JOIN figures AS last_year
    ON last_year.series IS NOT DISTINCT FROM staged.series
   AND last_year.month_index = staged.month_index - 12
