-- Runs of consecutive seasons with the same team and salary.
-- uses: season_salaries
WITH numbered AS (
    SELECT
        *,
        season[:4]::INT - row_number() OVER (PARTITION BY player, team, salary ORDER BY season)
            AS run
    FROM season_salaries
)
SELECT
    player, team, salary, min(season) AS start_season, max(season) AS end_season,
    count(*)::INT AS season_count, max(season) = max(max(season)) OVER () AS is_current
FROM numbered
GROUP BY player, team, salary, run
