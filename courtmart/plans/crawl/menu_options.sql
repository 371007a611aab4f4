-- The numbered options of the landing pages; the value is null without a value attribute.
-- uses: page_tags
SELECT
    page_id, site, url, attributes, text,
    (row_number() OVER (PARTITION BY page_id ORDER BY place) - 1)::INT AS option_idx,
    replace(
        nullif(regexp_extract(attributes, ' value=("[^"]*"|''[^'']*'')', 1), '')[2:-2], '\"', ''
    ) AS value
FROM page_tags
WHERE kind = 'landing' AND tag = 'option'
