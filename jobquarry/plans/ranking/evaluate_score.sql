WITH scored AS (
    SELECT unnest([title_class, 'ALL']) AS title_class, liked, score
    FROM ${mean_scores fresh_postings=rated_postings}
),
pairs AS (
    SELECT title_class, avg((sign(a.score - b.score) + 1) / 2) AS auc
    FROM scored a JOIN scored b USING (title_class)
    WHERE a.liked AND NOT b.liked
    GROUP BY title_class
)
SELECT title_class, count(*) FILTER (liked) AS n_liked, count(*) FILTER (NOT liked) AS n_disliked, auc
FROM (SELECT * FROM scored UNION ALL BY NAME SELECT 'ALL' AS title_class)
LEFT JOIN pairs USING (title_class)
GROUP BY title_class, auc
