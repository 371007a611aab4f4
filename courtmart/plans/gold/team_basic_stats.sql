-- Means per team and season, rounded half up in whole-number arithmetic.
-- uses: fact_stats, dim_teams
WITH cells AS (
    SELECT team_name, season, measure, round(value * 1000000)::HUGEINT AS millionths
    FROM (FROM fact_stats JOIN dim_teams USING (team_sk))
    UNPIVOT INCLUDE NULLS (value FOR measure IN (pts, mins, ast))
), means AS (
    SELECT
        team_name, season, measure,
        sign(sum(millionths)) * (
            (abs(sum(millionths)) + 5000 * count(millionths))
            // nullif(10000 * count(millionths), 0)
        ) / 100 AS mean
    FROM cells
    GROUP BY ALL
)
SELECT
    team_name, season,
    max(mean) FILTER (measure = 'pts') AS avg_player_points_per_game,
    max(mean) FILTER (measure = 'mins') AS avg_player_minutes_per_game,
    max(mean) FILTER (measure = 'ast') AS avg_player_assist_per_game
FROM means
GROUP BY ALL
