-- The headline figures of all marts, built from the CSV files and the fetched pages.
-- uses: bronze_teams_load AS teams, bronze_seasons_load AS seasons, bronze_awards_load AS awards
-- uses: bronze_salaries_load AS salaries, bronze_injuries_load AS injuries
-- uses: bronze_stats_load AS player_stats
-- uses: team_overview
SELECT * FROM team_overview
