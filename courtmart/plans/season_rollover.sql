-- The headline figures of all marts from the next lists and the reloaded lines, a season later.
-- uses: bronze_teams_load AS teams, bronze_seasons_load AS seasons, reloaded_stats AS player_stats
-- uses: team_overview
WITH in_window AS (
    SELECT * FROM days_missed_by_team WHERE season BETWEEN '2020_21' AND '2024_25'
), worst AS (
    SELECT team_name FROM in_window GROUP BY ALL
    ORDER BY avg(round(avg_days_missed_by_player * 10)::BIGINT) DESC NULLS LAST, team_name LIMIT 10
)
SELECT
    team_name, season, team_sk,
    team_overview.* EXCLUDE (team_name, season) REPLACE (
        [team_name, season] IN (SELECT [team_name, season] FROM in_window NATURAL JOIN worst)
            AS top_injured
    )
FROM team_overview JOIN dim_teams USING (team_name)
