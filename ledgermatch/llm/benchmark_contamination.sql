WITH texts AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (
        SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark
    )
), placed AS (
    SELECT id, is_item, words, width, unnest(range(1, len(words) - width + 2)) AS place
    FROM texts, (SELECT DISTINCT least(len(words), 13) AS width FROM texts WHERE is_item AND len(words) > 0)
    WHERE NOT is_item OR width = least(len(words), 13)
), windows AS (
    SELECT id, is_item, width, place, array_to_string(words[place : place + width - 1], ' ') AS spelled FROM placed
), hits AS (
    SELECT doc.id, CAST(item.id AS VARCHAR) AS item_id, unnest(range(doc.place, doc.place + doc.width)) AS word
    FROM windows AS doc JOIN windows AS item ON doc.spelled = item.spelled AND item.is_item AND NOT doc.is_item
), counted AS (
    SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
        sha256(coalesce(string_agg(DISTINCT item_id, ',' ORDER BY item_id), '')) AS items_sha256
    FROM (SELECT id, len(words) AS n_words FROM texts WHERE NOT is_item) LEFT JOIN hits USING (id)
    GROUP BY ALL
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted
