SELECT region,
       row_number() OVER (
           PARTITION BY region ORDER BY date DESC, score DESC, title, company NULLS FIRST, city, state
       ) AS rank,
       title, company, date, city, state, link, score
FROM ${mean_scores}
