-- The finalists' places in each season's payroll ranking.
-- uses: season_salaries
WITH payrolls AS (
    SELECT
        season, team_name, sum(salary)::DECIMAL(20, 0) AS payroll,
        (rank() OVER (PARTITION BY season ORDER BY sum(salary) DESC))::INT AS payroll_rank
    FROM season_salaries JOIN teams ON team = team_name
    GROUP BY season, team_name
), finalists AS (
    SELECT season, 'champion' AS finish, champion AS team_name FROM seasons
    UNION ALL
    SELECT season, 'runner_up', runner_up FROM seasons
)
SELECT
    season, finish, team_name, payroll, payroll_rank,
    (SELECT count(*) FROM payrolls AS field WHERE field.season = finalists.season)::INT
        AS ranked_teams
FROM finalists JOIN teams USING (team_name) LEFT JOIN payrolls USING (season, team_name)
