-- The bridge table without the fact's key.
-- uses: fact_stats, dim_injuries
SELECT
    injury_sk, links.player, season, team_sk, page_id, row_idx, injury, injured_on, returned,
    days_missed
FROM (SELECT player, season, team_sk, unnest(injury_sks) AS injury_sk FROM fact_stats) AS links
JOIN dim_injuries USING (injury_sk)
