-- The headline figures of all marts per team and season.
-- uses: team_basic_stats, most_scoring_teams, mvp_stats, salaries_stats, salaries_runaway
-- uses: days_missed_by_team, most_injured_teams
SELECT DISTINCT
    team_name, season, avg_player_points_per_game, avg_salary, max_salary,
    avg_days_missed_by_player,
    [team_name, season] IN (SELECT [team_name, season] FROM most_scoring_teams) AS top_scoring,
    [team_name, season] IN (SELECT [team_name, season] FROM salaries_runaway) AS top_paying,
    [team_name, season] IN (SELECT [team_name, season] FROM most_injured_teams) AS top_injured,
    (SELECT count(*) FROM mvp_stats WHERE mvp_stats.season = team_basic_stats.season)
        AS season_mvp_rows
FROM team_basic_stats
LEFT JOIN salaries_stats USING (team_name, season)
LEFT JOIN days_missed_by_team USING (team_name, season)
