-- The names whose lines differ between the raw table and the latest pulls.
-- uses: latest_pulls
WITH sides AS (
    SELECT true AS is_old, * FROM player_stats SEMI JOIN stat_reloads USING (season, season_phase)
    UNION ALL BY NAME
    SELECT false AS is_old, * FROM latest_pulls
), lines AS (
    SELECT is_old, season, season_phase, player_team, [
        pos, gp, mins, pts, fgm, fga, fg_pct, tpm, tpa, tp_pct, ftm, fta, ft_pct,
        reb, ast, stl, blk, tov, dd2, td3
    ] AS line
    FROM sides
), compared AS (
    SELECT
        season, season_phase, player_team,
        count(*) FILTER (is_old) AS old_lines, count(*) FILTER (NOT is_old) AS new_lines
    FROM lines
    GROUP BY ALL
    HAVING list(line ORDER BY line) FILTER (is_old)
        IS DISTINCT FROM list(line ORDER BY line) FILTER (NOT is_old)
)
SELECT
    season, season_phase, player_team,
    CASE WHEN old_lines = 0 THEN 'added' WHEN new_lines = 0 THEN 'removed' ELSE 'changed' END
        AS change_kind,
    old_lines, new_lines
FROM compared
