SELECT link, date, title, company, location, text, page_id,
       count(*) OVER (PARTITION BY link, date) AS n_cards
FROM ${ingest_crawl} ANTI JOIN sightings USING (link, date)
QUALIFY row_number() OVER (PARTITION BY link, date ORDER BY page_id DESC, pos DESC) = 1
