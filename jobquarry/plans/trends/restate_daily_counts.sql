WITH relevant AS (
    SELECT title, company, city, state, region, day, delivered_at::DATE AS arrived
    FROM ${classed_sightings}
    WHERE title_class <> 'NA' AND region IS NOT NULL AND day IS NOT NULL
),
published AS (
    SELECT as_of AS date, region, true AS is_first
    FROM (SELECT DISTINCT day AS as_of FROM relevant) JOIN relevant ON arrived <= as_of
    GROUP BY as_of, region, title, company, city, state
    HAVING min(day) = as_of
    UNION ALL
    SELECT date, region, false FROM ${counted_postings}
)
SELECT date, region,
       count(*) FILTER (is_first) AS first_n,
       count(*) FILTER (NOT is_first) AS final_n,
       final_n - first_n AS revision
FROM published
GROUP BY date, region
