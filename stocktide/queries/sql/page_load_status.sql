SELECT fetch_id, run_date, url, fetched_at, outcome, length(page)::INT AS chars, source_name
FROM {{target_fetches}}
