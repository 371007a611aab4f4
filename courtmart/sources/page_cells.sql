-- Every td and th of the data pages, with its row and the table section that it lies in.
-- uses: page_tags
WITH located AS (
    SELECT
        *,
        max(place) FILTER (regexp_full_match(tag, '/?(td|th|tr|thead|tbody|table)')) OVER so_far
            AS cell,
        max(place) FILTER (tag = 'tr') OVER so_far AS row_place,
        arg_max(classes, place) FILTER (tag = 'tr') OVER so_far AS row_classes,
        arg_max(tag, place) FILTER (regexp_full_match(tag, '/?(thead|tbody|table)')) OVER so_far
            AS section
    FROM page_tags
    WHERE kind = 'data'
    WINDOW so_far AS (PARTITION BY page_id ORDER BY place)
), cells AS (
    SELECT
        page_id, site, cell, row_place, row_classes, section,
        arg_min(tag, place) AS cell_tag,
        arg_min(attributes, place) LIKE '% width=%' AS has_width,
        string_agg(text, '' ORDER BY place) AS cell_text,
        arg_min(text, place) FILTER (tag = 'a') AS link,
        arg_min(text, place) FILTER (tag = 'span') AS span
    FROM located
    GROUP BY ALL
)
SELECT
    *,
    regexp_replace(cell_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS trimmed,
    row_number() OVER (PARTITION BY page_id, cell_tag ORDER BY cell) - 1 AS cell_idx
FROM cells
WHERE cell_tag IN ('td', 'th')
