-- Distinct members active over trailing 1, 7 and 28 days for each spine date, and stickiness.
WITH d AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
    FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), spine AS (
    SELECT CAST(t AS DATE) AS calendar_date
    FROM generate_series(TIMESTAMP '2025-02-27', TIMESTAMP '2032-12-13', INTERVAL 1 DAY) g(t)
), c AS (
    SELECT s.calendar_date,
           COUNT(DISTINCT d.user_id) FILTER (WHERE d.event_date = s.calendar_date) AS a1,
           COUNT(DISTINCT d.user_id) FILTER (WHERE d.event_date >= s.calendar_date - 6) AS a7,
           COUNT(DISTINCT d.user_id) AS a28
    FROM spine s JOIN d ON d.event_date BETWEEN s.calendar_date - 27 AND s.calendar_date
    GROUP BY s.calendar_date
)
SELECT s.calendar_date,
       CAST(COALESCE(a1, 0) AS BIGINT) AS active_1d,
       CAST(COALESCE(a7, 0) AS BIGINT) AS active_7d,
       CAST(COALESCE(a28, 0) AS BIGINT) AS active_28d,
       CAST(a1 AS DOUBLE) / NULLIF(a28, 0) AS stickiness
FROM spine s LEFT JOIN c USING (calendar_date)
