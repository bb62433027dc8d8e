WITH calendar AS ${history_days},
listed AS (
    SELECT c.day, c.region, [title, company, city, state] AS posting
    FROM (SELECT * FROM calendar UNION SELECT day - 1, region FROM calendar) c
    JOIN ${classed_sightings} s ON s.region = c.region AND s.delivered_at::DATE <= c.day
    WHERE title_class <> 'NA'
    GROUP BY ALL
    HAVING c.day - min(s.day) <= 14
)
SELECT c.day, c.region,
       count(today.posting) AS n_listed,
       count(today.posting) - count(yesterday.posting) AS n_added
FROM calendar c
LEFT JOIN listed today USING (day, region)
LEFT JOIN listed yesterday
  ON yesterday.day = c.day - 1 AND yesterday.posting IS NOT DISTINCT FROM today.posting
GROUP BY ALL
