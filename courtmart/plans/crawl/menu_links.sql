-- The links of the landing pages, with the table cell or list item that holds each.
-- uses: page_tags
SELECT
    page_id, site, url, place, text,
    regexp_extract(attributes, ' href="([^"]*)"', 1) AS href,
    arg_max({'tag': tag, 'classes': classes}, place)
        FILTER (regexp_full_match(tag, '/?(td|th|tr|table|li|ul)'))
        OVER (PARTITION BY page_id ORDER BY place) AS holder
FROM page_tags
WHERE kind = 'landing'
QUALIFY tag = 'a' AND attributes LIKE '% href=%'
