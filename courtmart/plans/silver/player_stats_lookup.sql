-- The default player's fact rows.
-- uses: fact_stats
SELECT
    player, season, season_phase, team_sk, salary, award_count, injury_count, pos, gp, mins, pts,
    fgm, fga, fg_pct, tpm, tpa, tp_pct, ftm, fta, ft_pct, reb, ast, stl, blk, tov, dd2, td3
FROM fact_stats
WHERE player = 'Tavlo Quenmarrick'
