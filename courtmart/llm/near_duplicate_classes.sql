-- Every document with the least id that it reaches over pairs of Jaccard similarity 0.75 or more.
WITH RECURSIVE texts AS (
    SELECT
        doc_id, regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
), postings AS (
    SELECT DISTINCT
        doc_id, unnest([
            array_to_string(words[start:start + 4], ' ')
            FOR start IN range(1, greatest(len(words) - 3, 2))
        ]) AS shingle
    FROM texts WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN postings USING (doc_id) GROUP BY ALL
), links AS (
    SELECT source, target
    FROM (
        SELECT one.doc_id AS source, other.doc_id AS target, count(*) AS shared
        FROM postings AS one JOIN postings AS other USING (shingle) GROUP BY ALL
    )
    JOIN sizes AS one ON one.doc_id = source
    JOIN sizes AS other ON other.doc_id = target
    WHERE 4 * shared >= 3 * (one.n_shingles + other.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS source FROM documents
    UNION
    SELECT doc_id, target FROM reached JOIN links USING (source)
)
SELECT doc_id, n_shingles, min(source) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
