-- Per season, the salary records of the latest crawl that yields any.
-- uses: page_records
SELECT
    page_id, row_idx,
    cells[1] AS rk, cells[2] AS player_pos, cells[3] AS team, cells[4] AS salary,
    replace(menu_text, '-', '_') AS season
FROM page_records
WHERE site = 'salaries' AND loaded
QUALIFY crawl_date = max(crawl_date) OVER (PARTITION BY season)
