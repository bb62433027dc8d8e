SELECT region,
       row_number() OVER (
           PARTITION BY region ORDER BY score DESC, title, company NULLS FIRST, city, state
       ) AS position,
       title, company, city, state, date, score
FROM ${mean_scores}
