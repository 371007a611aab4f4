-- The further pages that the first page of each salary list announces.
-- uses: page_tags, fetched_pages
WITH pagers AS (
    SELECT page_id, regexp_extract(
        arg_min(text, place), '^\s*(\d{1,4}) of (\d{1,4})\s*$', ['shown', 'total']
    ) AS pager
    FROM page_tags
    WHERE kind = 'data' AND list_contains(classes, 'page-numbers')
    GROUP BY page_id
), numbers AS (
    SELECT
        page_id,
        unnest(generate_series(try_cast(pager.shown AS INT) + 1, try_cast(pager.total AS INT)))::INT
            AS page_number
    FROM pagers
)
SELECT
    page_id, page_number, crawl_date, menu_text,
    url || if(ends_with(url, 'salaries'), '/_/page/', '/page/') || page_number AS target_url
FROM numbers JOIN fetched_pages USING (page_id)
WHERE site = 'salaries' AND NOT contains(url, '/page/')
