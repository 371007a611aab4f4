-- Distinct players out per team and day.
-- uses: injury_days
SELECT team_name, calendar_day, count(DISTINCT player) AS players_out
FROM injury_days JOIN teams ON team = team_name
GROUP BY ALL
