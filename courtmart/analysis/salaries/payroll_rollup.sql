-- Payroll per team and season, per season and overall.
-- uses: season_salaries
WITH paid AS (
    SELECT season AS period, coalesce(team_name, 'Unknown') AS payer, salary
    FROM season_salaries LEFT JOIN teams ON team = team_name
)
SELECT
    CASE WHEN period IS NULL THEN 'total' WHEN payer IS NULL THEN 'season' ELSE 'team' END AS grain,
    coalesce(period, 'All') AS season,
    coalesce(payer, 'All') AS team_name,
    count(*) AS salary_count,
    sum(salary)::DECIMAL(20, 0) AS payroll,
    max(salary) AS top_salary,
    median(salary::DOUBLE) AS median_salary
FROM paid
GROUP BY ROLLUP (period, payer)
HAVING count(*) > 0
