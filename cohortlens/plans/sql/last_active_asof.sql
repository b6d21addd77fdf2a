-- Per spine date and member, the latest active date strictly before the previous day.
WITH d AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM miles_events WHERE event_time IS NOT NULL
), spine AS (
    SELECT CAST(t AS DATE) AS calendar_date
    FROM generate_series(TIMESTAMP '2025-02-27', TIMESTAMP '2032-12-13', INTERVAL 1 DAY) g(t)
)
SELECT s.calendar_date, d.user_id, max(d.event_date) AS last_active_date
FROM spine s JOIN d ON d.event_date < s.calendar_date - 1
GROUP BY s.calendar_date, d.user_id
