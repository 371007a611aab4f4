-- The cost of a regular-season point, ranked within each season.
-- uses: stats_typed, season_salaries
WITH points AS (
    SELECT player, season, sum(gp * round(pts * 1000000)::HUGEINT) AS millionths
    FROM (SELECT DISTINCT * EXCLUDE (page_id, row_idx) FROM stats_typed)
    WHERE season_phase = 'Regular' AND gp > 0 AND pts > 0
    GROUP BY ALL
), costs AS (
    SELECT
        player, season, salary, millionths / 1000000 AS total_points,
        (((salary::HUGEINT * 200000000 + millionths) // (2 * millionths))::BIGINT * 0.01)
            ::DECIMAL(18, 2) AS cost_per_point
    FROM points JOIN season_salaries USING (player, season)
    WHERE salary > 0
)
SELECT *, (rank() OVER (PARTITION BY season ORDER BY cost_per_point))::INT AS value_rank FROM costs
