-- The team mart as a full rebuild from the reloaded lines gives it.
-- uses: reloaded_stats AS player_stats, team_basic_stats
SELECT *, season IN (SELECT season FROM stat_reloads) AS refreshed FROM team_basic_stats
