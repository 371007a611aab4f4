-- Each player's latest main contract.
-- uses: season_salaries
SELECT
    player, season, team, salary,
    max(salary) OVER career AS peak_salary, (count(*) OVER career)::INT AS season_count
FROM season_salaries
WINDOW career AS (PARTITION BY player)
QUALIFY season = max(season) OVER career
