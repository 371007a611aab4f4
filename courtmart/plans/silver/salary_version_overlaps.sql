-- Players and seasons with several salary versions.
-- uses: dim_salary
SELECT
    player, season, count(*) AS version_count, min(salary) AS min_salary, max(salary) AS max_salary
FROM dim_salary JOIN seasons ON season BETWEEN start_season AND end_season
GROUP BY ALL
HAVING count(*) > 1
