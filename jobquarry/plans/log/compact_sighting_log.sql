SELECT title, company, location, link, date, text, day,
       count(*) AS n_copies, min(delivered_at) AS first_delivered_at
FROM ${placed_sightings}
GROUP BY ALL
