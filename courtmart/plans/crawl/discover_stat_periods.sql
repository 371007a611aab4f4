-- The period menus of the statistics site.
-- uses: menu_options
SELECT
    page_id, option_idx,
    url || '/_/season/' || value[:4] || '/seasontype/' || value[6] AS target_url,
    replace(array_to_string(list_reverse(string_split(text, ' ')), '_'), '-', '_') AS batch_label
FROM menu_options
WHERE site = 'stats' AND contains(attributes, ' data-param-value')
    AND regexp_full_match(value, '\d{4}\|\d')
