-- Every player's seasons with the dimension rows that their fact rows refer to.
-- uses: fact_stats
WITH referred AS (
    SELECT
        player, season, list(team_sk) AS team_sks, list(salary_sk) AS salary_sks,
        flatten(list(award_sks)) AS award_sks, flatten(list(injury_sks)) AS injury_sks
    FROM fact_stats WHERE player <> '' GROUP BY ALL
), played_for AS (
    SELECT player, season, list(DISTINCT team_name ORDER BY team_name) AS team_names
    FROM (SELECT player, season, unnest(team_sks) AS team_sk FROM referred)
    JOIN dim_teams USING (team_sk) GROUP BY ALL
), paid AS (
    SELECT own.player, season, max(salary) AS top_salary
    FROM (SELECT player, season, unnest(salary_sks) AS salary_sk FROM referred) AS own
    JOIN dim_salary USING (salary_sk) GROUP BY ALL
), won AS (
    SELECT own.player, own.season, list(DISTINCT award ORDER BY award) AS award_names
    FROM (SELECT player, season, unnest(award_sks) AS award_sk FROM referred) AS own
    JOIN dim_awards USING (award_sk) WHERE award IS NOT NULL GROUP BY ALL
), suffered AS (
    SELECT
        own.player, season, list(DISTINCT injury ORDER BY injury) AS injury_types,
        sum(days_missed) AS days
    FROM (SELECT DISTINCT player, season, unnest(injury_sks) AS injury_sk FROM referred) AS own
    JOIN dim_injuries USING (injury_sk) GROUP BY ALL
)
SELECT
    player, season, coalesce(team_names, []) AS team_names, top_salary,
    coalesce(award_names, []) AS award_names, coalesce(injury_types, []) AS injury_types,
    coalesce(days, 0)::BIGINT AS injury_days,
    coalesce(list_contains(team_names, champion), false) AS on_champion_team
FROM referred
LEFT JOIN played_for USING (player, season)
LEFT JOIN paid USING (player, season)
LEFT JOIN won USING (player, season)
LEFT JOIN suffered USING (player, season)
LEFT JOIN dim_seasons USING (season)
