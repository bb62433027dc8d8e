SELECT c.page_id, pos, title, company, location, href[:250] AS link,
       strftime(fetched_at, '%Y-%m-%d') AS date, text
FROM ${decided_cards} c JOIN ${detail_page_text} d ON d.page_id = c.detail_page_id
WHERE outcome = 'ok'
