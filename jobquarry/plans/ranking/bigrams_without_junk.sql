WITH postings AS ${posting_bigrams},
junk AS (
    SELECT bigram
    FROM (SELECT unnest(list_distinct(bigrams)) AS bigram FROM postings)
    GROUP BY bigram
    HAVING count(*) * 5 > (SELECT count(*) FROM postings)
)
SELECT title, company, city, state,
       list_filter(bigrams, lambda b: NOT list_contains(junk_list, b)) AS bigrams
FROM postings, (SELECT coalesce(list(bigram), []) AS junk_list FROM junk)
