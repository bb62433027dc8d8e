WITH cards AS (
    SELECT *, title[:50] AS prefix, row_number() OVER (PARTITION BY page_id, title[:50] ORDER BY pos) AS turn
    FROM ${search_cards}
),
anchors AS (
    SELECT *, title[:50] AS prefix, row_number() OVER (PARTITION BY page_id, title[:50] ORDER BY pos) AS turn
    FROM ${page_anchors}
    WHERE is_job AND title <> ''
)
SELECT page_id, cards.pos, cards.title, anchors.pos AS anchor_pos, href
FROM cards LEFT JOIN anchors USING (page_id, prefix, turn)
