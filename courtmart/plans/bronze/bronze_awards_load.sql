-- Per season, the award records of the latest crawl that yields any.
-- uses: page_records
SELECT
    page_id, row_idx,
    nullif(cells[1], '') AS award, nullif(cells[2], '') AS recipient, nullif(cells[3], '') AS stats,
    menu_text AS season
FROM page_records
WHERE site = 'awards' AND loaded
QUALIFY crawl_date = max(crawl_date) OVER (PARTITION BY season)
