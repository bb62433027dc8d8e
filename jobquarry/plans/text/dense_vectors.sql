-- The postings whose vector is not zero, with all its 350 weights.
SELECT title, company, city, state, [title, company, city, state] AS posting,
       list_transform(range(350), lambda b: coalesce(weights[b::INT], 0)) AS vector
FROM (
    SELECT title, company, city, state, map(list(bucket), list(weight)) AS weights
    FROM ${tfidf_vectors}
    GROUP BY ALL
    HAVING max(weight) > 0
)
