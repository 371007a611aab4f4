-- The messages of the level info.
-- uses: logs_hourly_load
SELECT message FROM logs_hourly_load WHERE log_level = 'info'
