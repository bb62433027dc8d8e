SELECT title, company, city, state, min(day) AS date FROM ${placed_sightings} GROUP BY ALL
