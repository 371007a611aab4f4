-- The distinct season links of the older salary site.
-- uses: menu_links
WITH links AS (
    SELECT DISTINCT
        page_id, href AS target_url,
        regexp_replace(text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS menu_text
    FROM menu_links
    WHERE site = 'payroll' AND holder.tag = 'li' AND list_contains(holder.classes, 'all')
)
SELECT
    page_id,
    (row_number() OVER (PARTITION BY page_id ORDER BY menu_text DESC, target_url))::INT
        AS fetch_order,
    target_url, menu_text
FROM links
WHERE try_cast(regexp_extract(menu_text, '^(\d{1,9}) *(/|$)', 1) AS INT) >= 2000
