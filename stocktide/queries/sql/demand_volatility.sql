SELECT geo_level, category_code, count(*)::INT AS months, avg(sales) AS avg_sales,
    if(avg_sales > 0, stddev_samp(sales) / avg_sales, NULL) AS sales_cv,
    stddev_samp(mom_pct) AS mom_stddev
FROM {{monthly_sales}}
GROUP BY geo_level, category_code
