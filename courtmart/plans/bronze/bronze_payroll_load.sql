-- Per season, the older salary site's records of the latest crawl that yields any.
-- uses: page_records
SELECT
    page_id, row_idx,
    cells[1] AS rk, cells[2] AS player, cells[3] AS salary, cells[4] AS adjusted_salary,
    replace(menu_text, '/', '_') AS season
FROM page_records
WHERE site = 'payroll' AND loaded
QUALIFY crawl_date = max(crawl_date) OVER (PARTITION BY season)
