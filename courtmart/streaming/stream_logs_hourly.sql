-- Valid log rows per UTC hour and level.
-- uses: logs_hourly_load
SELECT
    to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start, log_level,
    count(*) AS row_count,
    count(*) FILTER (len(call_stack) > 0) AS with_stack,
    max(event_time) AS last_event_time
FROM logs_hourly_load
GROUP BY ALL
