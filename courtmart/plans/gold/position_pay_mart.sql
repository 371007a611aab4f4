-- Regular-season scoring, payroll and injury days per position and calendar season.
-- uses: fact_stats, dim_seasons
WITH listed AS (
    SELECT * FROM fact_stats WHERE season_phase = 'Regular' AND pos <> ''
), lines AS (
    SELECT season, pos, count(*) AS line_count, avg(pts) AS avg_points
    FROM (FROM listed QUALIFY rank() OVER (PARTITION BY season, player ORDER BY salary_sk) = 1)
    GROUP BY ALL
), pay AS (
    SELECT season, pos, sum(salary)::DECIMAL(20, 0) AS payroll
    FROM (SELECT DISTINCT season, pos, salary_sk, salary FROM listed)
    GROUP BY ALL
), hurt AS (
    SELECT season, pos, sum(injury_days)::BIGINT AS injury_days
    FROM (SELECT DISTINCT season, pos, player, injury_days FROM listed)
    GROUP BY ALL
)
SELECT season, season_type, pos, line_count, avg_points, payroll, injury_days
FROM lines JOIN pay USING (season, pos) JOIN hurt USING (season, pos) JOIN dim_seasons USING (season)
