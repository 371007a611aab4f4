-- The raw stat lines after all pulls.
-- uses: latest_pulls
SELECT * FROM player_stats ANTI JOIN stat_reloads USING (season, season_phase)
UNION ALL BY NAME
SELECT * FROM latest_pulls
