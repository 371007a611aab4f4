-- Each distinct event that has an id, and every event that has none.
SELECT DISTINCT * FROM user_events WHERE event_id IS NOT NULL
UNION ALL
SELECT * FROM user_events WHERE event_id IS NULL
