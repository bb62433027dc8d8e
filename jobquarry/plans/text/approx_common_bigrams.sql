WITH postings AS ${posting_bigrams}
SELECT bigram, count(*) AS n_postings
FROM (SELECT unnest(list_distinct(bigrams)) AS bigram FROM postings)
GROUP BY bigram
HAVING count(*) * 50 >= (SELECT count(*) FROM postings)
