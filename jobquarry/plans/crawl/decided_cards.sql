-- Cards with their fields, link, detail page and outcome.
SELECT c.*, l.href, s.fetched_at, d.page_id AS detail_page_id,
       CASE WHEN c.title IS NULL THEN 'no_title' WHEN c.company IS NULL THEN 'no_company'
            WHEN l.href IS NULL THEN 'no_link' WHEN d.page_id IS NULL THEN 'no_detail'
            ELSE 'ok' END AS outcome
FROM ${search_cards} c
JOIN ${card_links} l USING (page_id, pos)
JOIN crawl_pages s ON s.page_id = c.page_id
LEFT JOIN (SELECT * FROM crawl_pages WHERE kind = 'detail' AND html IS NOT NULL) d
  ON d.url = 'https://jobs.example.com' || l.href AND d.fetched_at::DATE = s.fetched_at::DATE
QUALIFY row_number() OVER (PARTITION BY c.page_id, c.pos ORDER BY d.fetched_at DESC, d.page_id DESC) = 1
