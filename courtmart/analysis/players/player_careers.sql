-- Career totals and averages weighted by games.
-- uses: stats_typed
SELECT
    player, season_phase,
    count(DISTINCT season) AS season_count,
    count(DISTINCT team_code) AS team_count,
    sum(gp)::BIGINT AS games,
    sum(gp * pts) FILTER (gp > 0) / sum(gp) FILTER (gp > 0 AND pts IS NOT NULL) AS points_per_game,
    sum(gp * reb) FILTER (gp > 0) / sum(gp) FILTER (gp > 0 AND reb IS NOT NULL)
        AS rebounds_per_game,
    sum(gp * ast) FILTER (gp > 0) / sum(gp) FILTER (gp > 0 AND ast IS NOT NULL) AS assists_per_game
FROM (SELECT DISTINCT * EXCLUDE (page_id, row_idx) FROM stats_typed)
WHERE player <> ''
GROUP BY ALL
