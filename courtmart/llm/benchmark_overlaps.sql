-- The documents that hold three quarters of a benchmark item's shingles, from all their shingles.
WITH texts AS (
    SELECT DISTINCT
        is_item, id, regexp_extract_all(upper(replace(text, 'ß', 'ss')), '[\pL\pM\pN]+') AS words
    FROM (
        SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents
    )
), widths AS (
    SELECT DISTINCT least(len(words), 5) AS width FROM texts WHERE is_item AND len(words) >= 3
), sets AS (
    SELECT
        is_item, id, list_distinct([
            array_to_string(words[start:start + width - 1], ' ')
            FOR start IN range(1, len(words) - width + 2)
        ]) AS shingles
    FROM texts JOIN widths ON NOT is_item OR width = least(len(words), 5)
), postings AS (
    SELECT is_item, id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
)
SELECT
    doc.id AS doc_id, item.id AS item_id, item.size AS item_shingles,
    count(*) AS shared_shingles, count(*) / item.size AS containment
FROM postings AS item JOIN postings AS doc USING (shingle)
WHERE item.is_item AND NOT doc.is_item
GROUP BY doc.id, item.id, item.size
HAVING 4 * count(*) >= 3 * item.size
