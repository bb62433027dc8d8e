SELECT region, count(state) AS n
FROM unnest(['CA', 'NY', 'WA', 'OR']) regions(region)
LEFT JOIN ${fresh_postings} USING (region)
GROUP BY region
