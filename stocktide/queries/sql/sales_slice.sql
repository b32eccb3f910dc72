SELECT geo_level, period, year, month, ceil(month / 3)::INT AS quarter,
    if(month BETWEEN 1 AND 12, ['Winter', 'Spring', 'Summer', 'Fall'][month % 12 // 3 + 1], 'Fall')
        AS season,
    display_name AS category_name, sales_millions, month_over_month_pct, year_over_year_pct
FROM {{unadjusted_sales}}
JOIN {{category_names}} USING (category_code)
WHERE category_code IN ('448', '4481') AND year BETWEEN 2019 AND 2024
