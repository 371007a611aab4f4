-- The top ten per season, phase and measure, ties included.
-- uses: stats_typed
WITH best AS (
    SELECT season, season_phase, measure_name, player, max(value) AS best_value
    FROM stats_typed UNPIVOT (value FOR measure_name IN (pts, reb, ast, stl, blk))
    WHERE player <> ''
    GROUP BY ALL
)
SELECT *, (rank() OVER (
    PARTITION BY season, season_phase, measure_name ORDER BY best_value DESC
))::INT AS leader_rank
FROM best
QUALIFY leader_rank <= 10
