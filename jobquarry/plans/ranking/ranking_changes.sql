WITH lists AS (
    SELECT *, true AS is_new FROM ${rank_postings}
    UNION ALL
    SELECT *, false FROM ${rank_postings run_day=previous_day logged_sightings=sightings_before_run_day}
)
SELECT title, company, city, state, region,
       CASE WHEN count(*) = 2 THEN 'kept' WHEN bool_or(is_new) THEN 'added' ELSE 'dropped' END AS change,
       max(rank) FILTER (NOT is_new) AS old_rank, max(rank) FILTER (is_new) AS new_rank,
       max(score) FILTER (NOT is_new) AS old_score, max(score) FILTER (is_new) AS new_score
FROM lists
GROUP BY title, company, city, state, region
