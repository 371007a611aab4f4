-- Salary figures per team and season, once for each best-paid fact row.
-- uses: fact_stats, dim_teams
WITH paid AS (
    SELECT
        team_name, season, player, salary,
        sum(salary::HUGEINT) OVER squad AS total, count(*) OVER squad AS lines,
        min(salary) OVER squad AS min_salary, max(salary) OVER squad AS max_salary
    FROM fact_stats JOIN dim_teams USING (team_sk)
    WHERE salary IS NOT NULL
    WINDOW squad AS (PARTITION BY team_name, season)
)
SELECT
    team_name, season,
    ((sign(total) * ((200 * abs(total) + lines) // (2 * lines)))::BIGINT * 0.01)::DECIMAL(13, 2)
        AS avg_salary,
    min_salary, max_salary, player AS best_paid_player
FROM paid
WHERE salary = max_salary
