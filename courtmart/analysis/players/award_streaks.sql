-- Runs of consecutive seasons with the same award.
-- uses: dim_awards
WITH wins AS (
    SELECT DISTINCT
        player, award, season,
        season[:4]::INT - dense_rank() OVER (PARTITION BY player, award ORDER BY season) AS run
    FROM dim_awards
    WHERE player IS NOT NULL AND award IS NOT NULL AND season IS NOT NULL
)
SELECT
    player, award, min(season) AS start_season, max(season) AS end_season,
    count(*)::INT AS season_count
FROM wins
GROUP BY player, award, run
