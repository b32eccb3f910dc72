SELECT geo_level, avg(sales_millions) FILTER (month BETWEEN 10 AND 12) AS q4_avg,
    avg(sales_millions) AS full_avg, if(full_avg > 0, (q4_avg - full_avg) / full_avg, 0) AS q4_uplift
FROM {{sales_slice}}
GROUP BY geo_level
