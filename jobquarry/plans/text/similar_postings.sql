-- By brute force: the five closest neighbours of each listed posting.
WITH vectors AS MATERIALIZED ${dense_vectors},
listed AS MATERIALIZED (
    SELECT * FROM vectors
    SEMI JOIN ${fresh_postings} f ON posting IS NOT DISTINCT FROM [f.title, f.company, f.city, f.state]
)
SELECT a.title, a.company, a.city, a.state,
       b.title AS other_title, b.company AS other_company, b.city AS other_city, b.state AS other_state,
       list_cosine_similarity(a.vector, b.vector) AS cosine
FROM listed a JOIN vectors b ON a.posting IS DISTINCT FROM b.posting
WHERE cosine >= 0.8
QUALIFY row_number() OVER (PARTITION BY a.posting ORDER BY cosine DESC) <= 5
