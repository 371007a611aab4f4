-- Five seasons of the ten teams that lost most days in them.
-- uses: days_missed_by_team
WITH scored AS (
    SELECT
        *, avg(round(avg_days_missed_by_player * 10)::BIGINT) OVER (PARTITION BY team_name) AS score
    FROM days_missed_by_team
    WHERE season BETWEEN '2019_20' AND '2023_24'
)
SELECT * EXCLUDE (score) FROM scored
QUALIFY dense_rank() OVER (ORDER BY score DESC NULLS LAST, team_name) <= 10
