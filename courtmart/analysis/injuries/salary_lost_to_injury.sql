-- The pay that falls on days out, per team and season.
-- uses: injury_days, dim_seasons, season_salaries
WITH missed AS (
    SELECT player, season, count(DISTINCT calendar_day) AS days
    FROM injury_days JOIN dim_seasons ON calendar_day BETWEEN season_start AND season_end
    GROUP BY ALL
)
SELECT
    team_name, season,
    count(*) AS paid_players,
    count(days) AS injured_players,
    coalesce(sum(days), 0)::BIGINT AS days_out,
    sum(salary)::DECIMAL(20, 0) AS payroll,
    coalesce(sum(salary::DOUBLE * days / (season_end - season_start + 1)), 0) AS salary_lost
FROM season_salaries
JOIN teams ON team = team_name
JOIN dim_seasons USING (season)
LEFT JOIN missed USING (player, season)
WHERE season_start <= season_end
GROUP BY ALL
