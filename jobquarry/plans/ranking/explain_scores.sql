WITH grams AS MATERIALIZED (
    SELECT [title, company, city, state] AS posting, bigram,
           (hash % 350 + 350) % 350 AS bucket, count(*) AS n
    FROM ${hashed_bigrams}
    GROUP BY ALL
),
lengths AS (
    SELECT [title, company, city, state] AS posting, sqrt(sum(weight * weight)) AS norm
    FROM ${tfidf_vectors}
    GROUP BY ALL
),
weights AS MATERIALIZED (
    SELECT g.posting, bigram, n * idf / nullif(norm, 0) AS weight
    FROM grams g
    JOIN ${fit_idf} USING (bucket)
    JOIN lengths l ON g.posting IS NOT DISTINCT FROM l.posting
),
shared AS (
    SELECT a.posting, [i.title, i.company, i.state] AS ideal, count(*) AS n,
           sum(a.weight * b.weight) AS part,
           list(a.bigram ORDER BY round(a.weight * b.weight, 9) DESC, a.bigram)[:5] AS best
    FROM ${resolve_ideal_postings} i
    JOIN weights b ON b.posting = [i.title, i.company, i.city, i.state]
    JOIN weights a ON a.bigram = b.bigram
    GROUP BY ALL
)
SELECT p.* EXCLUDE (score), coalesce(n, 0) AS n_shared,
       CASE WHEN cosine IS NOT NULL THEN coalesce(part, 0) END AS shared_part,
       cosine - shared_part AS collision_part,
       CASE WHEN cosine IS NULL OR best IS NULL THEN [] ELSE best END AS top_bigrams
FROM ${score_pairs} p
LEFT JOIN shared
  ON posting IS NOT DISTINCT FROM [title, company, city, state]
 AND ideal = [ideal_title, ideal_company, ideal_state]
