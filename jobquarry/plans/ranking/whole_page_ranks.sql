-- All postings of crawl_pages and ideal_pages, and their ranks by the text of the whole page.
WITH pooled AS MATERIALIZED (
    SELECT * FROM ${ingest_crawl}
    UNION ALL
    SELECT * FROM (WITH crawl_pages AS (SELECT * FROM ideal_pages) SELECT * FROM ${ingest_crawl})
)
SELECT p.title, p.company, p.city, p.state, p.date, p.link,
       region, rank AS page_rank, score AS page_score
FROM ${dedup_postings logged_sightings=pooled_sightings} p
LEFT JOIN ${rank_postings logged_sightings=pooled_sightings} r USING (title, company, city, state)
