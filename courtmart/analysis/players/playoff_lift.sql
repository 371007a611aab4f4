-- Playoff scoring beside regular-season scoring.
-- uses: stats_typed
WITH phases AS (
    SELECT
        player, season, season_phase,
        sum(gp)::BIGINT AS games, sum(gp * pts::DECIMAL(25, 6))::DOUBLE / sum(gp) AS points
    FROM (SELECT DISTINCT * EXCLUDE (page_id, row_idx) FROM stats_typed)
    WHERE player <> '' AND gp > 0 AND pts IS NOT NULL
    GROUP BY ALL
)
SELECT
    player, season, regular.games AS regular_games, post.games AS post_games,
    regular.points AS regular_points, post.points AS post_points,
    post.points / nullif(regular.points, 0) AS lift
FROM phases AS regular JOIN phases AS post USING (player, season)
WHERE regular.season_phase = 'Regular' AND post.season_phase = 'Post'
