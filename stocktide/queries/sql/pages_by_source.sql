SELECT source_name, count(*) AS pages, min(scraped_at) AS first_scraped FROM page_history GROUP BY ALL
