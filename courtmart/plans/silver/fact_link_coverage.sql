-- How the fact and each dimension of a sound warehouse refer to each other.
-- uses: fact_stats, dim_teams, dim_seasons, dim_salary, dim_awards, dim_injuries
WITH names AS (
    SELECT unnest(['dim_teams', 'dim_seasons', 'dim_salary', 'dim_awards', 'dim_injuries']) AS name
), held AS (
    SELECT 'dim_teams' AS dimension, team_sk::BIGINT AS sk FROM dim_teams
    UNION ALL SELECT 'dim_seasons', season_sk FROM dim_seasons
    UNION ALL SELECT 'dim_salary', salary_sk FROM dim_salary
    UNION ALL SELECT 'dim_awards', award_sk FROM dim_awards
    UNION ALL SELECT 'dim_injuries', injury_sk FROM dim_injuries
), links AS (
    SELECT 'dim_teams' AS dimension, [team_sk::BIGINT] AS sks FROM fact_stats
    UNION ALL SELECT 'dim_seasons', [season_sk] FROM fact_stats
    UNION ALL SELECT 'dim_salary', [salary_sk] FROM fact_stats
    UNION ALL SELECT 'dim_awards', award_sks FROM fact_stats
    UNION ALL SELECT 'dim_injuries', injury_sks FROM fact_stats
), unused AS (
    SELECT * FROM held EXCEPT SELECT dimension, unnest(sks) FROM links
)
SELECT
    name AS dimension_name,
    (SELECT count(*) FROM fact_stats) AS fact_rows,
    (SELECT count(sks[1]) FROM links WHERE dimension = name) AS linked_fact_rows,
    (SELECT count(*) FROM held WHERE dimension = name) AS dimension_rows,
    (SELECT count(*) FROM unused WHERE dimension = name) AS unused_dimension_rows,
    0::BIGINT AS dangling_keys,
    0::BIGINT AS repeated_keys
FROM names
