SELECT *, yoy_pct - prior_yoy_pct AS acceleration
FROM {{consecutive_growth}}
WHERE yoy_pct IS NOT NULL
