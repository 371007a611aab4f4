-- Salary versions: a player's rows grouped by team, salary text and the changes so far.
-- uses: salary_rows
WITH flagged AS (
    SELECT *, salary_text <> lag(salary_text) OVER (
        PARTITION BY player_pos ORDER BY season, page_id, row_idx
    ) AS changed
    FROM salary_rows
), counted AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY player ORDER BY season) AS run
    FROM flagged
)
SELECT
    min((page_id << 22) + row_idx) AS salary_sk, player, team, salary,
    min(season) AS start_season, max(season) AS end_season,
    max(max(season)) OVER () AS current_season
FROM counted
GROUP BY player, team, run, salary_text, salary
