WITH crawled AS MATERIALIZED ${crawled_sightings}
SELECT r.*, EXISTS (
    SELECT 1 FROM ${placed_sightings logged_sightings=crawled_sightings} c
    WHERE [c.title, c.company, c.city, c.state] IS NOT DISTINCT FROM [r.title, r.company, r.city, r.state]
) AS crawled
FROM ${rank_postings logged_sightings=logged_and_crawled_sightings} r
