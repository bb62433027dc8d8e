WITH bare AS (
    SELECT page_id, regexp_replace(
        html,
        '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)'
        || '|<[a-z/!?](?:=\s*"[^"]*"?|=\s*''[^'']*''?|[^>])*>?',
        '', 'g'
    ) AS encoded
    FROM crawl_pages
    WHERE kind = 'detail'
)
SELECT page_id, regexp_replace(${decoded_entities}, '[\n\r\t]', ' ', 'g') AS text FROM bare
