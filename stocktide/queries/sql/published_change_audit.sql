SELECT geo_level, category_code, period, mom_pct AS computed_pct, figure / 100 AS published_pct
FROM {{monthly_sales}}
JOIN {{winning_figures}} USING (geo_level, category_code, period)
WHERE data_type_code = 'PCSM' AND seasonally_adj = 'no'
  AND abs(computed_pct - published_pct) > 0.0005 + 1e-9
