-- Every row of the fifteen teams with the highest top salaries.
-- uses: salaries_stats
WITH scored AS (
    SELECT *, avg(max_salary) OVER (PARTITION BY team_name) AS score FROM salaries_stats
)
SELECT * EXCLUDE (score) FROM scored
QUALIFY dense_rank() OVER (ORDER BY score DESC, team_name) <= 15
