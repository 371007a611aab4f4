-- Team scoring averages over all stat lines.
-- uses: stats_typed
SELECT
    team_name, season, season_phase,
    count(*) AS line_count, avg(pts) AS avg_points, avg(mins) AS avg_minutes,
    avg(ast) AS avg_assists,
    first(player ORDER BY pts DESC, player) FILTER (pts IS NOT NULL) AS top_scorer
FROM stats_typed JOIN teams ON team_code = abbreviation
GROUP BY ALL
