-- Zero-filled daily counts with the overlapping ad-hoc definitions of new, retained and resurrected.
WITH d AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
    FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), f AS (
    SELECT user_id, min(event_date) AS first_date FROM d GROUP BY user_id
), c AS (
    SELECT d.event_date,
           COUNT(*) FILTER (WHERE f.first_date >= d.event_date - 1) AS new_users,
           COUNT(*) FILTER (WHERE f.first_date < d.event_date - 1 AND y.user_id IS NOT NULL) AS retained_users,
           COUNT(*) FILTER (WHERE f.first_date < d.event_date - 1) AS resurrected_users
    FROM d JOIN f USING (user_id)
    LEFT JOIN d y ON y.user_id = d.user_id AND y.event_date = d.event_date - 1
    GROUP BY d.event_date
), spine AS (
    SELECT CAST(t AS DATE) AS calendar_date
    FROM generate_series(TIMESTAMP '2025-02-27', TIMESTAMP '2032-12-13', INTERVAL 1 DAY) g(t)
)
SELECT s.calendar_date,
       CAST(COALESCE(c.new_users, 0) AS BIGINT) AS new_users,
       CAST(COALESCE(c.retained_users, 0) AS BIGINT) AS retained_users,
       CAST(COALESCE(c.resurrected_users, 0) AS BIGINT) AS resurrected_users,
       CAST(0 AS BIGINT) AS churned_users
FROM spine s LEFT JOIN c ON c.event_date = s.calendar_date
