-- The sightings from the pages of the configured searches.
SELECT title, company, location, link, date, text, NULL::TIMESTAMP AS delivered_at
FROM ${ingest_crawl}
WHERE page_id IN (SELECT page_id FROM crawl_pages SEMI JOIN searches USING (role, location))
