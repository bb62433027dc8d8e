WITH checked AS (
    SELECT line_id, line,
           CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS record
    FROM log_lines
    WHERE regexp_matches(line, '[^ \t]')
)
SELECT line_id,
       CASE WHEN record IS NULL THEN 'corrupt' ELSE 'ok' END AS status,
       record ->> 'title' AS title,
       record ->> 'company' AS company,
       record ->> 'location' AS location,
       record ->> 'link' AS link,
       record ->> 'date' AS date,
       record ->> 'text' AS text,
       CASE WHEN record IS NULL THEN line END AS raw
FROM checked
