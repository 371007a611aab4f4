-- Per season and phase, the stat lines of the latest crawl that yields any.
-- uses: page_records
SELECT
    page_id, row_idx,
    cells[1] AS rk, cells[2] AS player_team, cells[3] AS pos,
    cells[4] AS gp, cells[5] AS mins, cells[6] AS pts,
    cells[7] AS fgm, cells[8] AS fga, cells[9] AS fg_pct,
    cells[10] AS tpm, cells[11] AS tpa, cells[12] AS tp_pct,
    cells[13] AS ftm, cells[14] AS fta, cells[15] AS ft_pct,
    cells[16] AS reb, cells[17] AS ast, cells[18] AS stl, cells[19] AS blk, cells[20] AS tov,
    cells[21] AS dd2, cells[22] AS td3,
    replace(split_part(menu_text, ' ', 1), '-', '_') AS season,
    if(ends_with(menu_text, 'Postseason'), 'Post', 'Regular') AS season_phase
FROM page_records
WHERE site = 'stats' AND loaded
QUALIFY crawl_date = max(crawl_date) OVER (PARTITION BY season, season_phase)
