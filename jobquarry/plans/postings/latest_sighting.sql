SELECT title, company, location, link, day AS date, coalesce(s.text, '') AS text, delivered_at,
       city, state
FROM ${placed_sightings} s
QUALIFY row_number() OVER (
    PARTITION BY title, company, city, state
    ORDER BY day DESC NULLS LAST, link DESC NULLS LAST, coalesce(s.text, '') DESC,
             location DESC NULLS LAST, delivered_at DESC
) = 1
