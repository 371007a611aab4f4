-- Injury days per player for each team and calendar season.
-- uses: fact_stats, dim_teams, dim_seasons
WITH squads AS (
    SELECT
        team_sk, season_sk, sum(injury_days) AS days, nullif(count(DISTINCT player), 0) AS players
    FROM fact_stats
    GROUP BY ALL
)
SELECT
    team_name, team_sk, season,
    sign(days) * ((20 * abs(days) + players) // (2 * players)) / 10 AS avg_days_missed_by_player,
    season_length_days
FROM squads JOIN dim_teams USING (team_sk) JOIN dim_seasons USING (season_sk)
