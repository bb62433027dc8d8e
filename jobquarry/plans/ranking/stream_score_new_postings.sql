WITH ideals AS (SELECT * FROM ${resolve_ideal_postings} WHERE n_matches > 0),
ideal_weights AS (
    SELECT [title, company, state] AS ideal, bucket,
           weight / nullif(sqrt(sum(weight * weight) OVER (PARTITION BY title, company, state)), 0) AS weight
    FROM ${tfidf_vectors} SEMI JOIN ideals USING (title, company, city, state)
),
new_weights AS (
    SELECT [title, company, city, state] AS posting, bucket,
           tf * idf / nullif(sqrt(sum((tf * idf) ** 2) OVER (PARTITION BY title, company, city, state)), 0) AS weight
    FROM ${bucket_counts dedup_postings=new_postings} JOIN ${fit_idf} USING (bucket)
),
scores AS (
    SELECT posting, trunc(round(100 * sum(a.weight * b.weight), 9)) AS score
    FROM new_weights a JOIN ideal_weights b USING (bucket)
    GROUP BY posting, ideal
)
SELECT title, company, city, state, region, line_id, link,
       coalesce(sum(score), 0) / nullif((SELECT count(*) FROM ideals), 0) AS score
FROM ${new_postings} LEFT JOIN scores ON posting IS NOT DISTINCT FROM [title, company, city, state]
GROUP BY title, company, city, state, region, line_id, link
