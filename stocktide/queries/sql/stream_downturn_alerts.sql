SELECT DISTINCT ON (geo_level, category_code)
    *, coalesce(yoy_pct < 0 AND prior_yoy_pct < 0, false) AS alert
FROM {{consecutive_growth}}
ORDER BY period DESC
