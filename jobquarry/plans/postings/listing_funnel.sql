WITH postings AS ${posting_facts},
stages(stage, name, n) AS (
    SELECT 1, 'sightings', count(*) FROM sightings
    UNION ALL SELECT 2, 'postings', count(*) FROM postings
    UNION ALL SELECT 3, 'relevant', count(*) FROM postings WHERE title_class <> 'NA'
    UNION ALL SELECT 4, 'in_region', count(region) FROM postings WHERE title_class <> 'NA'
    UNION ALL SELECT 5, 'fresh', count(*) FROM ${fresh_postings}
)
SELECT *, lag(n) OVER (ORDER BY stage) - n AS n_lost FROM stages
