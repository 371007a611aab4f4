-- Each player's best-paid row per season, with the change since the previous one.
-- uses: salary_rows
WITH main AS (
    SELECT player, season, team, salary
    FROM salary_rows
    WHERE consecutive AND salary IS NOT NULL
    QUALIFY row_number()
        OVER (PARTITION BY player, season ORDER BY salary DESC, page_id, row_idx) = 1
)
SELECT
    *,
    lag(season) OVER career AS previous_season,
    lag(salary) OVER career AS previous_salary,
    (salary - lag(salary) OVER career)::DECIMAL(11, 0) AS salary_change
FROM main
WINDOW career AS (PARTITION BY player ORDER BY season)
