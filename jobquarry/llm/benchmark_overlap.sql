WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), items AS (
    SELECT item_id, least(len(words), 10) AS width, words
    FROM (
        SELECT item_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
        FROM benchmark)
    WHERE len(words) > 0
), item_windows AS (
    SELECT item_id, width, array_to_string(words[i:i + width - 1], ' ') AS passage
    FROM items, unnest(range(1, len(words) - width + 2)) AS starts(i)
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS i FROM docs
), ahead AS (
    SELECT doc_id, i, list(word) OVER (
        PARTITION BY doc_id ORDER BY i ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS words
    FROM placed
), doc_windows AS (
    SELECT doc_id, i, width, array_to_string(words[1:width], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM items) ON len(words) >= width
), hits AS (
    SELECT doc_id, count(DISTINCT word_no) AS n_hit, count(DISTINCT item_id) AS n_items,
        array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM (
        SELECT doc_id, item_id, unnest(range(i, i + width)) AS word_no
        FROM doc_windows JOIN item_windows USING (width, passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(listed, '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)
