SELECT a.region, a.rank, a.title, a.company, a.city, a.state, a.date, a.score, b.score AS old_score
FROM ${rank_postings posting_bigrams=bigrams_without_junk} a
JOIN ${mean_scores} b
  ON [a.title, a.company, a.city, a.state] IS NOT DISTINCT FROM [b.title, b.company, b.city, b.state]
