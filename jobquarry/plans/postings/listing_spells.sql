WITH gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY title, company, city, state ORDER BY day) AS gap
    FROM ${placed_sightings}
    WHERE day IS NOT NULL
),
spells AS (
    SELECT *, count(*) FILTER (gap IS NULL OR gap > 14)
              OVER (PARTITION BY title, company, city, state ORDER BY day) AS spell
    FROM gaps
)
SELECT title, company, city, state, spell,
       min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day) AS n_days, count(DISTINCT link) AS n_links
FROM spells
GROUP BY ALL
