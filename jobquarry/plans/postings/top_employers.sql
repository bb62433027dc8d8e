SELECT region,
       row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, company) AS rank,
       company,
       count(*) AS n_postings,
       count(*) FILTER (${run_day} - date <= 14) AS n_fresh,
       count(*) / sum(count(*)) OVER (PARTITION BY region) AS share
FROM ${posting_facts}
WHERE title_class <> 'NA' AND region IS NOT NULL AND company <> ''
GROUP BY region, company
QUALIFY rank <= 10
