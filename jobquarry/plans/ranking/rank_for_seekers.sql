WITH picks AS (
    SELECT seeker_id, title AS ideal_title, company AS ideal_company, state AS ideal_state,
           max(coalesce(weight, 1)) AS weight
    FROM seeker_picks
    GROUP BY ALL
),
scored AS (
    SELECT seeker_id, c.*, sum(score * weight)::DOUBLE / sum(weight) AS score
    FROM ${score_pairs ideal_picks=all_seeker_picks} p
    JOIN picks USING (ideal_title, ideal_company, ideal_state)
    JOIN ${fresh_postings} c
      ON [c.title, c.company, c.city, c.state] IS NOT DISTINCT FROM [p.title, p.company, p.city, p.state]
    WHERE weight > 0
    GROUP BY ALL
)
SELECT seeker_id, region,
       row_number() OVER (
           PARTITION BY seeker_id, region
           ORDER BY date DESC, score DESC, title, company NULLS FIRST, city, state
       ) AS rank,
       title, company, city, state, date, score
FROM scored
QUALIFY rank <= 20
