WITH occurrences AS (
    SELECT to_json([title, company, city, state])::VARCHAR AS posting, bigram, width,
           CASE WHEN width = 0 THEN bigram ELSE ((hash % width + width) % width)::VARCHAR END AS term
    FROM ${hashed_bigrams}, unnest([0, 350, 4096, 262144]) widths(width)
),
weights AS (
    SELECT posting, width, term, count(*) * ln(
        ((SELECT count(*) FROM ${dedup_postings}) + 1) / (count(*) OVER (PARTITION BY width, term) + 1)
    ) AS weight
    FROM occurrences
    GROUP BY posting, width, term
),
lengths AS (SELECT posting, width, sqrt(sum(weight * weight)) AS length FROM weights GROUP BY ALL),
ideals AS (
    SELECT * FROM lengths
    WHERE length > 0
      AND posting IN (SELECT to_json([title, company, city, state])::VARCHAR FROM ${resolve_ideal_postings})
),
cosines AS (
    SELECT a.posting, i.posting AS ideal, a.width,
           coalesce(sum(a.weight * b.weight), 0) / nullif(sqrt(sum(a.weight * a.weight)) * i.length, 0) AS cosine
    FROM weights a
    JOIN ideals i USING (width)
    LEFT JOIN weights b ON b.posting = i.posting AND b.width = a.width AND b.term = a.term
    WHERE a.posting IN (SELECT to_json([title, company, city, state])::VARCHAR FROM ${fresh_postings})
    GROUP BY a.posting, i.posting, a.width, i.length
),
errors AS (
    SELECT hashed.width, abs(hashed.cosine - plain.cosine) AS error
    FROM cosines hashed JOIN cosines plain USING (posting, ideal)
    WHERE plain.width = 0
),
loads AS (SELECT width, count(DISTINCT bigram) AS n FROM occurrences GROUP BY width, term)
SELECT w.width, l.*, e.*
FROM unnest([350, 4096, 262144]) w(width),
     LATERAL (
         SELECT coalesce(sum(n), 0)::BIGINT AS n_bigrams, count(*) AS n_buckets, coalesce(max(n), 0) AS max_load
         FROM loads WHERE loads.width = w.width
     ) l,
     LATERAL (
         SELECT count(error) AS n_pairs, avg(error) AS mean_error, max(error) AS max_error
         FROM errors WHERE errors.width = w.width
     ) e
