-- The links in table cells of the injury site's landing pages.
-- uses: menu_links
SELECT
    page_id,
    (row_number() OVER (PARTITION BY page_id ORDER BY place) - 1)::INT AS link_idx,
    if(href LIKE '/%', array_to_string(string_split(url, '/')[:3], '/'), '') || href AS target_url,
    text AS menu_text
FROM menu_links
WHERE site = 'injuries' AND holder.tag = 'td'
