-- The players numbered in name order.
-- uses: stats_typed
SELECT
    row_number() OVER (ORDER BY player) AS player_sk, player,
    min(season) AS first_season, max(season) AS last_season, count(*) AS line_count
FROM stats_typed
WHERE player <> ''
GROUP BY player
