SELECT period, period[:4]::INT AS year, period[-2:]::INT AS month, ceil(month / 3)::INT AS quarter,
    if(month BETWEEN 1 AND 12, ['Winter', 'Spring', 'Summer', 'Fall'][month % 12 // 3 + 1], 'Fall')
        AS season
FROM (SELECT DISTINCT period FROM {{staged_rows}})
