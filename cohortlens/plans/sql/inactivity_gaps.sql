-- Returns of a member after seven or more days since their previous active date.
WITH d AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date FROM miles_events WHERE event_time IS NOT NULL
), l AS (
    SELECT user_id, event_date, lag(event_date) OVER (PARTITION BY user_id ORDER BY event_date) AS prev_event_date FROM d
)
SELECT user_id, event_date, prev_event_date, CAST(date_diff('day', prev_event_date, event_date) AS BIGINT) AS diff
FROM l WHERE date_diff('day', prev_event_date, event_date) >= 7
