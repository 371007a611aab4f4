-- Valid log rows per hour and level, on time or more than two hours behind earlier deliveries.
WITH valid AS (
    SELECT * FROM log_deliveries
    WHERE log_level IS NOT NULL AND event_time IS NOT NULL AND message IS NOT NULL
        AND coalesce(len(call_stack) = list_count(call_stack), true)
), watermarks AS (
    SELECT
        delivered_at,
        (SELECT max(event_time) FROM valid WHERE valid.delivered_at < own.delivered_at)
            - INTERVAL 2 HOUR AS watermark
    FROM (SELECT DISTINCT delivered_at FROM valid) AS own
), counted AS (
    SELECT
        time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, log_level,
        count(*) FILTER (event_time < watermark IS NOT TRUE) AS row_count,
        count(*) FILTER (event_time < watermark) AS late_count
    FROM valid JOIN watermarks USING (delivered_at)
    GROUP BY ALL
)
SELECT *, hour_start + INTERVAL 3 HOUR <= (SELECT max(event_time) FROM valid) AS is_closed
FROM counted
