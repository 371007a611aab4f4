-- Every tag of every landing page and data page, with the decoded text that follows it. This is
-- enough for pages that nest neither tables nor spans and use only the common named entities.
-- uses: fetched_pages
WITH documents AS (
    SELECT 'landing' AS kind, page_id, site, url, html FROM index_pages
    UNION ALL
    SELECT 'data', page_id, site, url, html FROM fetched_pages
), cut AS (
    SELECT * EXCLUDE (html),
        string_split(regexp_replace(html, '(?is)<!--.*?-->|<script.*?</script>', '', 'g'), '<')[2:]
            AS pieces
    FROM documents
), tags AS (
    SELECT * EXCLUDE (pieces), generate_subscripts(pieces, 1) AS place, unnest(pieces) AS piece
    FROM cut
), runs AS (
    SELECT *, regexp_extract_all(piece[strpos(piece, '>') + 1:], '&#?\w+;|&|[^&]+') AS runs
    FROM tags
)
SELECT
    kind, page_id, site, url, place,
    lower(regexp_extract(piece, '^/?\w+')) AS tag,
    regexp_extract(piece, '^/?\w+([^>]*)', 1) AS attributes,
    string_split(regexp_extract(piece, '^[^>]* class="([^"]*)"', 1), ' ') AS classes,
    coalesce(array_to_string([
        CASE
            WHEN run LIKE '&#x%;' THEN chr(('0' || run[3:-2])::INT)
            WHEN run LIKE '&#%;' THEN chr(run[3:-2]::INT)
            WHEN run = '&amp;' THEN '&'
            WHEN run = '&lt;' THEN '<'
            WHEN run = '&gt;' THEN '>'
            WHEN run = '&quot;' THEN '"'
            WHEN run = '&nbsp;' THEN chr(160)
            ELSE run
        END
        FOR run IN runs
    ], ''), '') AS text
FROM runs
