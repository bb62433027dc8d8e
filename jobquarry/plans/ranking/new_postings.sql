-- The relevant postings that the raw lines have and the log lacks, each by its first line.
SELECT title, company, city, state, region, line_id, link, coalesce(text, '') AS text
FROM ${classed_sightings logged_sightings=delivered_sightings} l
WHERE title_class <> 'NA' AND region IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ${placed_sightings} s
    WHERE [s.title, s.company, s.city, s.state] IS NOT DISTINCT FROM [l.title, l.company, l.city, l.state]
)
QUALIFY row_number() OVER (PARTITION BY title, company, city, state ORDER BY delivered_at, line_id) = 1
