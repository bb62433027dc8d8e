WITH finds AS (
    SELECT p.role, p.location, to_json([title, company, city, state])::VARCHAR AS posting,
           count(DISTINCT (p.role, p.location)) OVER (PARTITION BY title, company, city, state) AS n
    FROM ${placed_sightings logged_sightings=ingest_crawl}
    JOIN (SELECT * FROM crawl_pages SEMI JOIN searches USING (role, location)) p USING (page_id)
)
SELECT role, location,
       count(posting) AS n_sightings,
       count(DISTINCT posting) AS n_postings,
       count(DISTINCT posting) FILTER (n = 1) AS n_exclusive
FROM (SELECT DISTINCT * FROM searches) LEFT JOIN finds USING (role, location)
GROUP BY ALL
