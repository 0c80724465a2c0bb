WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[place : place + 3], ' ') AS shingle
    FROM (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS place FROM texts WHERE len(words) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), members AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM members AS one JOIN members AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
), reached AS (
    SELECT doc_id, doc_id AS target FROM texts
    UNION
    SELECT doc_id, other FROM reached JOIN links ON target = one
)
SELECT doc_id, n_shingles, min(target) AS component_id, doc_id = min(target) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
