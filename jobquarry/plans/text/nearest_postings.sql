-- By brute force: the 20 postings most like each one that a seeker picked.
WITH vectors AS MATERIALIZED ${dense_vectors},
picked AS MATERIALIZED (
    SELECT * FROM vectors
    SEMI JOIN ${resolve_ideal_postings ideal_picks=all_seeker_picks} USING (title, company, city, state)
)
SELECT a.title AS pick_title, a.company AS pick_company, a.state AS pick_state,
       row_number() OVER (
           PARTITION BY a.posting ORDER BY list_cosine_similarity(a.vector, b.vector) DESC
       ) AS rank,
       b.title, b.company, b.city, b.state, list_cosine_similarity(a.vector, b.vector) AS cosine
FROM picked a JOIN vectors b ON a.posting IS DISTINCT FROM b.posting
QUALIFY rank <= 20
