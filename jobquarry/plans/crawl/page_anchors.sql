WITH scanned AS (
    SELECT page_id, regexp_extract_all(
        html,
        '(?is)<!--.*?(?:-->|$)|<script\b.*?(?:</script\s*>|$)|<style\b.*?(?:</style\s*>|$)'
        || '|<[a-z/!?](?:=\s*"[^"]*"?|=\s*''[^'']*''?|[^>])*>?'
    ) AS tags
    FROM crawl_pages
),
tags AS (SELECT page_id, unnest(tags) AS tag, generate_subscripts(tags, 1) AS nth FROM scanned),
attributes AS (
    SELECT page_id, nth,
           regexp_extract_all(tag[3:], '[^\s/>=]+(?:\s*=\s*(?:"[^"]*"|''[^'']*''|[^\s>]*))?') AS pairs
    FROM tags
    WHERE regexp_full_match(tag, '(?is)<a[\s/](?:=\s*"[^"]*"|=\s*''[^'']*''|=\s*[^\s"''>]|[^=>])*=?>')
),
raw AS (
    SELECT page_id, nth, list_transform(['href', 'title', 'data-tn-element'], lambda name: regexp_replace(
        list_filter(pairs, lambda pair: lower(regexp_extract(pair, '[^\s=]+')) = name)[1],
        '(?s)^[^=]*=?\s*(?:"(.*)"|''(.*)''|(.*))$', '\1\2\3'
    )) AS found
    FROM attributes
),
cleaned AS (
    SELECT *, list_transform(found, lambda encoded: regexp_replace(
        ${decoded_entities}, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'
    )) AS fields
    FROM raw
    WHERE found[1] IS NOT NULL
)
SELECT page_id, (row_number() OVER (PARTITION BY page_id ORDER BY nth) - 1)::INT AS pos,
       fields[2] AS title, fields[1] AS href, found[3] IS NOT DISTINCT FROM 'jobTitle' AS is_job
FROM cleaned
