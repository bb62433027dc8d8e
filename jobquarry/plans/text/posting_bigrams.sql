WITH cleaned AS (
    SELECT *, lower(regexp_replace(text, '[^A-Za-z]+', ' ', 'g')) AS clean,
           (SELECT coalesce(list(word), []) FROM stop_words) AS stop_list
    FROM ${dedup_postings}
),
tokenized AS (
    SELECT title, company, city, state, list_filter(
        CASE WHEN clean = ' ' THEN [] ELSE string_split(rtrim(clean, ' '), ' ') END,
        lambda token: NOT list_contains(stop_list, token)
    ) AS tokens
    FROM cleaned
)
SELECT *, list_transform(
    list_zip(tokens, tokens[2:], true), lambda pair: pair[1] || ' ' || pair[2]
) AS bigrams
FROM tokenized
