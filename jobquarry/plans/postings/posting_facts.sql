-- Postings with everything that other statements derive from their sightings.
SELECT title, company, city, state, region, title_class,
       min(day) OVER posting AS date,
       day AS last_seen,
       link,
       coalesce(s.text, '') AS text,
       count(*) OVER posting AS n_sightings
FROM ${classed_sightings} s
WINDOW posting AS (PARTITION BY title, company, city, state)
QUALIFY row_number() OVER (
    PARTITION BY title, company, city, state
    ORDER BY day DESC NULLS LAST, link DESC NULLS LAST, coalesce(s.text, '') DESC
) = 1
