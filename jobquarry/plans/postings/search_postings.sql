WITH roles AS (
    SELECT DISTINCT role,
           list_transform(regexp_extract_all(role, '[A-Za-z]+'), lambda w: lower(w)) AS wanted
    FROM searches
),
postings AS (
    SELECT *, list_transform(
        regexp_extract_all(concat(title, ' ', text), '[A-Za-z]+'), lambda w: lower(w)
    ) AS words
    FROM ${dedup_postings}
),
matches AS (
    SELECT role, title, company, city, state, date,
           len(list_filter(words, lambda w: list_contains(wanted, w))) AS hits
    FROM roles JOIN postings ON len(wanted) > 0 AND list_has_all(words, wanted)
)
SELECT role,
       row_number() OVER (
           PARTITION BY role
           ORDER BY hits DESC, date DESC NULLS LAST, title NULLS FIRST, company NULLS FIRST, city, state
       ) AS rank,
       title, company, city, state, date, hits,
       count(*) OVER (PARTITION BY role) AS n_matches
FROM matches
QUALIFY rank <= 20
