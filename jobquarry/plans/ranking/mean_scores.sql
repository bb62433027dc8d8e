-- The candidates of score_pairs, each with the mean of its scores.
SELECT c.*, avg(p.score) AS score
FROM ${fresh_postings} c
LEFT JOIN ${score_pairs} p
  ON [c.title, c.company, c.city, c.state] IS NOT DISTINCT FROM [p.title, p.company, p.city, p.state]
GROUP BY ALL
