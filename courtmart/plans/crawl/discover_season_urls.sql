-- The season menus of the award and salary sites.
-- uses: menu_options
SELECT
    page_id, option_idx, site,
    regexp_replace(value, '^//www\.', 'https://') AS target_url, text AS menu_text
FROM menu_options
WHERE value <> '#' AND (
    site = 'salaries'
    OR site = 'awards' AND contains(value, '_/year')
        AND regexp_full_match(text, ' *\d{1,9} *') AND try_cast(text AS INT) >= 2000
)
