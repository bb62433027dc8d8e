WITH vectors AS (SELECT posting, vector FROM ${dense_vectors}),
candidates AS MATERIALIZED (
    SELECT * FROM ${fresh_postings}
    LEFT JOIN vectors ON posting IS NOT DISTINCT FROM [title, company, city, state]
),
ideals AS MATERIALIZED (
    SELECT * FROM ${resolve_ideal_postings}
    LEFT JOIN vectors ON posting = [title, company, city, state]
    WHERE n_matches > 0
)
SELECT c.title, c.company, c.city, c.state,
       i.title AS ideal_title, i.company AS ideal_company, i.state AS ideal_state,
       list_cosine_similarity(c.vector, i.vector) AS cosine,
       coalesce(trunc(round(100 * cosine, 9)), 0)::BIGINT AS score
FROM candidates c, ideals i
