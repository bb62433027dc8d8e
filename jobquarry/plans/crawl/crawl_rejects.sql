SELECT page_id, outcome AS reason, count(*) AS n
FROM ${decided_cards}
WHERE outcome <> 'ok'
GROUP BY ALL
