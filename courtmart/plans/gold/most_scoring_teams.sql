-- Every season of the seven teams that score most.
-- uses: team_basic_stats
WITH scored AS (
    SELECT
        *,
        avg(round(avg_player_points_per_game * 100)::BIGINT) OVER (PARTITION BY team_name) AS score
    FROM team_basic_stats
)
SELECT * EXCLUDE (score) FROM scored
QUALIFY dense_rank() OVER (ORDER BY score DESC NULLS LAST, team_name) <= 7
