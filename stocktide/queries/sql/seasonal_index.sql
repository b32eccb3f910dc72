SELECT * EXCLUDE (typical), if(typical > 0, avg_sales / typical, NULL) AS seasonal_index
FROM {{month_means}}
