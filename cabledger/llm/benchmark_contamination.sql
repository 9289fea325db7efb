-- The words of each document that lie in a window of a test item, found by joining all windows.
WITH words AS (
    SELECT
        id, is_item,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM (SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark)
), item_windows AS (
    SELECT id::VARCHAR AS item_id, width, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM (
        SELECT *, least(len(words), 10) AS width, unnest(range(1, len(words) - width + 2)) AS start
        FROM words
        WHERE is_item AND len(words) > 0
    )
), document_windows AS (
    SELECT id, start, array_to_string(words[start:start + width - 1], ' ') AS passage
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS start
        FROM words, (SELECT DISTINCT width FROM item_windows)
        WHERE NOT is_item
    )
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (
        SELECT id, item_id, unnest(range(start, start + width)) AS place
        FROM document_windows JOIN item_windows USING (passage)
    )
    GROUP BY id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (id)
WHERE NOT is_item
