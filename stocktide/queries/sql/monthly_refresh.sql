WITH reloaded AS {{reloaded_observations}}, history AS {{page_scrape_load}}
SELECT * FROM (
    WITH retail_observations AS (FROM reloaded),
    sizes (table_name, row_count) AS (
        SELECT 'raw_observations', count(*) FROM reloaded
        UNION ALL SELECT 'page_history', count(*) FROM history
        UNION ALL SELECT 'corpus', count(DISTINCT slug) FROM history
        UNION ALL SELECT 'staging', count(*) FROM {{stage_observations}}
        UNION ALL SELECT 'dim_date', count(year + month) FROM {{dim_date}}
        UNION ALL SELECT 'dim_category', count(*) FROM {{dim_category}}
        UNION ALL SELECT 'dim_region', count(*) FROM {{dim_region}}
        UNION ALL SELECT 'fact_sales', count(*) FROM {{fact_sales}}
    )
    SELECT table_name, row_count, count(model)::INT AS checks_run,
        (count(*) FILTER (NOT passed))::INT AS checks_failed,
        coalesce(sum(failures), 0)::BIGINT AS failures
    FROM sizes
    LEFT JOIN {{mart_quality_report}} ON model = table_name
    GROUP BY table_name, row_count
)
