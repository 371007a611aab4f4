-- The log table's partitions after marking a run on 15 July 2025.
-- uses: logs_hourly_load
WITH marked AS (
    SELECT event_hour, log_level, event_time, len(call_stack) AS frames FROM logs_hourly_load
    UNION ALL
    SELECT
        '2025-07-15-00', unnest(['info', 'warning', 'error']), TIMESTAMPTZ '2025-07-15 00:00:00+00',
        3
)
SELECT
    event_hour, log_level,
    count(*) AS row_count,
    coalesce(sum(frames), 0)::BIGINT AS frame_count,
    min(event_time) AS first_event_time
FROM marked
GROUP BY ALL
