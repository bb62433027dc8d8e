WITH cells AS (
    SELECT coalesce(region, 'none') AS r, title_class AS c,
           coalesce(strftime(date, '%Y-%m'), 'none') AS m, company, n_sightings
    FROM ${posting_facts}
)
SELECT coalesce(r, 'ALL') AS region, coalesce(c, 'ALL') AS title_class, coalesce(m, 'ALL') AS month,
       count(*) AS n_postings,
       count(DISTINCT company) AS n_companies,
       sum(n_sightings)::BIGINT AS n_sightings
FROM cells
GROUP BY CUBE (r, c, m)
HAVING count(*) > 0
