WITH records AS (SELECT DISTINCT title, company, location, link, date, text FROM sightings),
cards AS MATERIALIZED (
    SELECT c.*, s.archive_key AS search_key, d.archive_key AS detail_key
    FROM ${ingest_crawl} c
    JOIN ${card_outcomes} o USING (page_id, pos)
    JOIN ${filed_pages} s ON s.page_id = c.page_id
    JOIN ${filed_pages} d ON d.page_id = o.detail_page_id
),
compared AS (
    SELECT r.*, page_id, pos, search_key, detail_key,
           CASE WHEN page_id IS NOT NULL THEN list_where(['title', 'company', 'location'], [
               r.title IS DISTINCT FROM c.title,
               r.company IS DISTINCT FROM c.company,
               r.location IS DISTINCT FROM c.location
           ]) END AS differing,
           [lower(word) FOR word IN regexp_extract_all(coalesce(r.text, ''), '[A-Za-z]+')] AS ours,
           [lower(word) FOR word IN regexp_extract_all(c.text, '[A-Za-z]+')] AS theirs
    FROM records r LEFT JOIN cards c ON r.link = c.link AND r.date = c.date
)
SELECT title, company, location, link, date, text,
       CASE WHEN page_id IS NULL THEN 'unarchived' WHEN len(differing) > 0 THEN 'differs'
            ELSE 'agrees' END AS status,
       differing,
       CASE WHEN page_id IS NULL THEN NULL WHEN len(ours || theirs) = 0 THEN 1.0
            ELSE len(list_intersect(ours, theirs)) / len(list_distinct(ours || theirs))
       END AS text_overlap,
       search_key, detail_key
FROM compared
QUALIFY row_number() OVER (
    PARTITION BY title, company, location, link, date, text
    ORDER BY len(differing), page_id DESC, pos DESC
) = 1
