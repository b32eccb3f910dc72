WITH fact AS {{fact_sales}}, orphans (column_name, missing_key) AS (
    SELECT 'period', period FROM fact ANTI JOIN {{stage_observations}} USING (period)
    UNION ALL
    SELECT 'category_code', category_code FROM fact ANTI JOIN {{dim_category}} USING (category_code)
    UNION ALL
    SELECT 'region_code', region_code FROM fact ANTI JOIN {{dim_region}} USING (region_code)
)
SELECT *, count(*) AS row_count FROM orphans WHERE missing_key IS NOT NULL GROUP BY ALL
