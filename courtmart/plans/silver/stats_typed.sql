-- The stat lines with player, team code and numeric measures.
WITH typed AS (
    SELECT
        page_id, row_idx, pos, season, season_phase,
        regexp_extract(player_team, '(?s)^(.*) ', 1) AS player,
        split_part(regexp_extract(player_team, '[^ ]*$'), '/', 1) AS team_code,
        try_cast(regexp_extract(COLUMNS('^(rk|gp|dd2|td3)$'), '^ *(-?\d{1,9}) *$', 1) AS INT),
        try_cast(regexp_extract(
            COLUMNS('^(mins|pts|(fg|tp|ft)(m|a|_pct)|reb|ast|stl|blk|tov)$'),
            '^ *(-?\d{1,9}(\.\d{1,6})?) *$', 1
        ) AS DOUBLE)
    FROM player_stats
)
SELECT
    page_id, row_idx, rk, player, team_code, pos, gp, mins, pts, fgm, fga, fg_pct, tpm, tpa, tp_pct,
    ftm, fta, ft_pct, reb, ast, stl, blk, tov, dd2, td3, season, season_phase
FROM typed
