-- The exact counts that the sketches estimate.
SELECT c.day, c.region,
       count(DISTINCT [title, company, city, state]) FILTER (s.day IS NOT NULL) AS n_active
FROM ${history_days} c
LEFT JOIN ${placed_sightings} s ON s.region = c.region AND s.day BETWEEN c.day - 14 AND c.day
GROUP BY ALL
