-- Moves between listed teams from one paid season to the next.
-- uses: season_salaries
WITH steps AS (
    SELECT *, lag(team) OVER (PARTITION BY player ORDER BY season) AS from_team FROM season_salaries
)
SELECT
    from_team, team AS to_team,
    count(*) AS move_count,
    count(DISTINCT player) AS player_count,
    count(*) FILTER (salary_change > 0) AS raise_count,
    sum(salary_change)::DECIMAL(21, 0) AS total_salary_change
FROM steps
WHERE from_team <> team
    AND from_team IN (SELECT team_name FROM teams) AND team IN (SELECT team_name FROM teams)
GROUP BY ALL
