SELECT geo_level, category_code, month, avg_sales / typical AS seasonal_index,
    if(seasonal_index > 1, 'understock', 'overstock') AS risk, avg_sales - typical AS gap_millions
FROM {{month_means}}
WHERE typical > 0 AND abs(seasonal_index - 1) > 0.1 + 1e-9
