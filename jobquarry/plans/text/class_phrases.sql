WITH postings AS (
    SELECT title_class, bigrams,
           count(*) OVER (PARTITION BY title_class) AS all_inside,
           greatest(count(*) OVER () - all_inside, 1) AS all_outside
    FROM ${posting_bigrams} p JOIN ${classify_titles} t ON p.title IS NOT DISTINCT FROM t.title
),
counts AS (
    SELECT title_class, bigram, all_inside, all_outside, count(*) AS n_inside,
           (sum(count(*)) OVER (PARTITION BY bigram) - count(*))::BIGINT AS n_outside
    FROM (SELECT title_class, all_inside, all_outside, unnest(list_distinct(bigrams)) AS bigram FROM postings)
    GROUP BY title_class, bigram, all_inside, all_outside
)
SELECT title_class,
       row_number() OVER (
           PARTITION BY title_class ORDER BY n_inside * all_outside - n_outside * all_inside DESC, bigram
       ) AS rank,
       bigram, n_inside, n_outside,
       n_inside / all_inside - n_outside / all_outside AS gap
FROM counts
WHERE title_class <> 'NA'
QUALIFY rank <= 20
