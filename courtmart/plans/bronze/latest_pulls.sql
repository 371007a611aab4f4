-- Per season and phase, the lines of the latest pull.
SELECT * FROM stat_reloads
QUALIFY pulled_at = max(pulled_at) OVER (PARTITION BY season, season_phase)
