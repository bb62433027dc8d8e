WITH titles AS (SELECT title, count(*) AS n_sightings FROM ${logged_sightings} GROUP BY title)
SELECT title,
       CASE WHEN title LIKE '%Machine Learn%' OR title LIKE '%ML%' THEN 'ML'
            WHEN title LIKE '%Artificial Intel%' OR title LIKE '%AI%' THEN 'AI'
            WHEN title LIKE '%Statist%' THEN 'STAT'
            WHEN title LIKE '%Analytic%' THEN 'ANA'
            WHEN title LIKE '%Data Scientist%' THEN 'DS'
            WHEN title LIKE '%Programmer%' THEN 'PRG'
            WHEN title LIKE '%Data Engin%' THEN 'DE'
            ELSE 'NA' END AS title_class,
       title_class <> 'NA' AS relevant,
       n_sightings
FROM titles
