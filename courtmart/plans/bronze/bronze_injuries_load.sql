-- Per injury type, the records of the latest crawl that yields any.
-- uses: page_records
SELECT
    page_id, row_idx,
    cells[1] AS player, cells[2] AS team, cells[3] AS injured_on, cells[4] AS returned,
    cells[5] AS days_missed,
    replace(menu_text, ' ', '_') AS injury
FROM page_records
WHERE site = 'injuries' AND loaded
QUALIFY crawl_date = max(crawl_date) OVER (PARTITION BY injury)
