WITH slices AS (
    SELECT geo_level AS slice_id, month, sales_millions
    FROM {{unadjusted_sales}}
    JOIN {{default_selection}} USING (geo_level, category_code)
    WHERE selected AND year BETWEEN 2019 AND 2024
)
SELECT * RENAME (slice_id AS geo_level) FROM {{headline_figures}}
