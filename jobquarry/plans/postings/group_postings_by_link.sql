WITH RECURSIVE links AS (
    SELECT DISTINCT to_json([title, company, city, state])::VARCHAR AS posting, link
    FROM ${placed_sightings}
    WHERE link <> ''
),
reached(posting, label) AS (
    SELECT posting, min(link) FROM links GROUP BY posting
    UNION
    SELECT b.posting, r.label FROM reached r JOIN links a USING (posting) JOIN links b ON a.link = b.link
),
labelled AS (
    SELECT p.*, (SELECT min(label) FROM reached r WHERE r.posting = p.posting) AS group_link
    FROM (SELECT *, to_json([title, company, city, state])::VARCHAR AS posting FROM ${dedup_postings}) p
)
SELECT title, company, city, state, group_link,
       count(*) OVER job AS n_postings, min(date) OVER job AS group_date
FROM labelled
WINDOW job AS (PARTITION BY group_link, CASE WHEN group_link IS NULL THEN posting END)
