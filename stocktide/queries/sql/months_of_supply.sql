WITH supplied AS (
    SELECT geo_level, category_code, period, figure AS inventory_millions, sales AS sales_millions,
        figure / sales AS months_of_supply,
        max(figure / sales) OVER (
            PARTITION BY geo_level, category_code ORDER BY month_index
            RANGE BETWEEN 12 PRECEDING AND 12 PRECEDING
        ) AS last_year_supply
    FROM {{monthly_sales}}
    JOIN {{winning_figures}} USING (geo_level, category_code, period, month_index)
    WHERE data_type_code = 'IM' AND seasonally_adj = 'no' AND sales > 0
)
SELECT *,
    CASE WHEN coalesce(last_year_supply, 0) <= 0 THEN NULL
         WHEN months_of_supply / last_year_supply > 1.1 + 1e-9 THEN 'overstock'
         WHEN months_of_supply / last_year_supply < 0.9 - 1e-9 THEN 'understock'
         ELSE 'balanced' END AS risk
FROM supplied
