-- Daily active and core members on every date of the 2025-02-27 .. 2032-12-13 spine.
WITH ev AS (
    SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type
    FROM miles_events
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), spine AS (
    SELECT CAST(d AS DATE) AS calendar_date
    FROM generate_series(TIMESTAMP '2025-02-27', TIMESTAMP '2032-12-13', INTERVAL 1 DAY) t(d)
), counts AS (
    SELECT event_date,
           COUNT(DISTINCT user_id) AS n,
           COUNT(DISTINCT CASE WHEN event_type IN ('miles_earned', 'miles_redeemed') THEN user_id END) AS core
    FROM ev GROUP BY event_date
)
SELECT s.calendar_date,
       CAST(COALESCE(c.n, 0) AS BIGINT) AS DAU,
       CAST(COALESCE(c.core, 0) AS BIGINT) AS core_DAU
FROM spine s LEFT JOIN counts c ON c.event_date = s.calendar_date
