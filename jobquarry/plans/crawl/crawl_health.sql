WITH fetched AS (SELECT page_id, role, location, fetched_at::DATE AS day FROM crawl_pages WHERE kind = 'search'),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM fetched)
SELECT role, location, day,
       count(DISTINCT page_id) AS n_pages,
       count(outcome) AS n_cards,
       count(*) FILTER (outcome <> 'ok') AS n_failed,
       CASE WHEN n_pages = 0 THEN 'missing' WHEN n_cards = 0 THEN 'empty'
            WHEN n_failed * 2 > n_cards THEN 'broken' ELSE 'ok' END AS status
FROM (SELECT DISTINCT * FROM searches, days)
LEFT JOIN fetched USING (role, location, day)
LEFT JOIN ${card_outcomes} USING (page_id)
GROUP BY role, location, day
