WITH before_recovery AS MATERIALIZED (
    SELECT *, 'import' AS writer FROM sightings
    UNION ALL SELECT * EXCLUDE (line_id), 'stream' FROM ${delivered_sightings}
    UNION ALL SELECT *, 'crawl' FROM ${crawled_sightings} WHERE date = '2024-01-30'
),
shared_log AS MATERIALIZED (
    SELECT * FROM before_recovery
    UNION ALL
    SELECT title, company, location, link, date, text, NULL, 'recovery'
    FROM ${recover_log_from_archive} ANTI JOIN before_recovery USING (link, date)
),
counts AS (
    SELECT [title, company, city, state] AS posting,
           count(*) FILTER (writer = 'import') AS n_initial,
           count(*) FILTER (writer = 'stream') AS n_streamed,
           count(*) FILTER (writer = 'crawl') AS n_crawled,
           count(*) FILTER (writer = 'recovery') AS n_recovered
    FROM ${placed_sightings logged_sightings=shared_log_sightings}
    GROUP BY ALL
)
SELECT r.*, coalesce(final_url, 'https://jobs.example.com' || link) AS url, counts.* EXCLUDE (posting)
FROM ${rank_postings logged_sightings=shared_log_sightings} r
JOIN counts ON posting IS NOT DISTINCT FROM [r.title, r.company, r.city, r.state]
JOIN ${resolve_final_urls logged_sightings=shared_log_sightings} u
  ON posting IS NOT DISTINCT FROM [u.title, u.company, u.city, u.state]
