SELECT title, company, state,
       count(city) OVER (PARTITION BY title, company, state) AS n_matches, city, date, link
FROM ${ideal_picks} LEFT JOIN ${dedup_postings} USING (title, company, state)
QUALIFY row_number() OVER (PARTITION BY title, company, state ORDER BY city) = 1
