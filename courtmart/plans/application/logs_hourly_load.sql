-- The valid log rows with their UTC hour.
SELECT *, strftime(make_timestamp(epoch_us(event_time)), '%Y-%m-%d-%H') AS event_hour
FROM app_logs
WHERE log_level IS NOT NULL AND event_time IS NOT NULL AND message IS NOT NULL
    AND (call_stack IS NULL OR list_count(call_stack) = len(call_stack))
