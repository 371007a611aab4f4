-- The fact rows linked to the award MVP, once per link.
-- uses: fact_stats, dim_awards
SELECT
    links.player, pos, gp AS games_played, pts AS points, mins AS minutes_per_game,
    ast AS assists_per_game, reb AS rebounds_per_game, dd2 AS double_double, td3 AS triple_double,
    links.season, award
FROM (SELECT *, unnest(award_sks) AS award_sk FROM fact_stats) AS links
JOIN dim_awards USING (award_sk)
WHERE award = 'MVP'
