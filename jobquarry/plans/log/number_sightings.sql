WITH parsed AS (
    SELECT day AS date, title, company, location, link, coalesce(text, '') AS text
    FROM ${placed_sightings}
)
SELECT row_number() OVER (
           ORDER BY date NULLS FIRST, title NULLS FIRST, company NULLS FIRST,
                    location NULLS FIRST, link NULLS FIRST, text
       ) AS job_id, *
FROM parsed
