-- Sightings with their city, state, region and valid crawl day.
WITH pieces AS (
    SELECT *, list_transform(
        string_split(regexp_replace(location, '\p{Nd}', '', 'g'), ','),
        lambda piece: regexp_replace(piece, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
    ) AS pieces
    FROM ${logged_sightings}
)
SELECT * EXCLUDE (pieces),
       CASE WHEN len(pieces) = 2 THEN pieces[1] ELSE 'NA' END AS city,
       CASE WHEN len(pieces) = 2 THEN pieces[2] ELSE 'NA' END AS state,
       CASE WHEN state IN ('CA', 'NY', 'WA', 'OR') THEN state WHEN state = 'NJ' THEN 'NY' END AS region,
       CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date NOT LIKE '0000%'
            THEN try_cast(date AS DATE) END AS day
FROM pieces
