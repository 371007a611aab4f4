-- The fact table without its own key.
-- uses: stats_typed, dim_teams, dim_seasons, dim_salary, dim_awards, dim_injuries
WITH merged AS (
    SELECT typed.*, team_sk, count(*) OVER alike AS copies
    FROM stats_typed AS typed
    JOIN player_stats AS raw USING (page_id, row_idx)
    LEFT JOIN dim_teams ON abbreviation = team_code
    WINDOW alike AS (
        PARTITION BY player, team_sk, raw.season, raw.season_phase, raw.rk, raw.pos, raw.gp,
            raw.mins, raw.pts, raw.fgm, raw.fga, raw.fg_pct, raw.tpm, raw.tpa, raw.tp_pct, raw.ftm,
            raw.fta, raw.ft_pct, raw.reb, raw.ast, raw.stl, raw.blk, raw.tov, raw.dd2, raw.td3
    )
    QUALIFY row_number() OVER alike = 1
), honours AS (
    SELECT player, season, 'Regular' AS season_phase, list(award_sk) AS won
    FROM dim_awards GROUP BY ALL
), hurt AS (
    SELECT
        player, season, 'Regular' AS season_phase,
        list(injury_sk ORDER BY injury_sk) AS injury_sks, sum(days_missed) AS days
    FROM dim_injuries JOIN dim_seasons
        ON injured_on BETWEEN season_start AND season_end
            OR returned BETWEEN season_start AND season_end
    GROUP BY ALL
), linked AS (
    SELECT *
    FROM merged
    LEFT JOIN honours USING (player, season, season_phase)
    LEFT JOIN hurt USING (player, season, season_phase)
    LEFT JOIN dim_seasons USING (season)
)
SELECT
    linked.player, team_sk, season_sk, salary_sk, salary,
    CASE WHEN won IS NOT NULL THEN list_sort(flatten([won FOR copy_no IN range(copies)])) END
        AS award_sks,
    coalesce(len(won) * copies, 0)::INT AS award_count,
    injury_sks,
    coalesce(len(injury_sks), 0)::INT AS injury_count,
    coalesce(days, 0)::BIGINT AS injury_days,
    pos, gp, mins, pts, fgm, fga, fg_pct, tpm, tpa, tp_pct, ftm, fta, ft_pct,
    reb, ast, stl, blk, tov, dd2, td3, season, season_phase
FROM linked
LEFT JOIN dim_salary
    ON dim_salary.player = linked.player AND season BETWEEN start_season AND end_season
