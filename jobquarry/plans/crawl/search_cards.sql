WITH scanned AS (
    SELECT page_id, regexp_extract_all(
        html,
        '(?s)data-tn-element="jobTitle"(.*?)<span (?:itemprop="addressLocality"|class="location")>([^<]*)<',
        ['body', 'place']
    ) AS cards
    FROM crawl_pages
    WHERE kind = 'search'
),
cards AS (
    SELECT page_id, generate_subscripts(cards, 1)::INT - 1 AS pos, unnest(cards, recursive := true)
    FROM scanned
),
decoded AS (
    SELECT page_id, pos, list_transform([
        regexp_replace(
            CASE WHEN body LIKE '>%</a>%' THEN regexp_extract(body, '(?s)^>(.*?)</a>', 1)
                 ELSE regexp_extract(body, 'title="([^"]*)"', 1) END,
            '<[^>]*>', '', 'g'
        ),
        regexp_replace(regexp_extract(body, '(?s)<span class="company"[^>]*>(.*?)</span>', 1), '<[^>]*>', '', 'g'),
        place
    ], lambda encoded: ${decoded_entities}) AS fields
    FROM cards
)
SELECT page_id, pos,
       nullif(regexp_replace(fields[1], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS title,
       nullif(regexp_replace(fields[2], '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), '') AS company,
       fields[3] AS location
FROM decoded
