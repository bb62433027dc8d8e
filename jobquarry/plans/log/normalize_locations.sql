SELECT location, city, state, region, count(*) AS n_sightings
FROM ${placed_sightings}
GROUP BY ALL
