-- MAU: active and core members per month with events.
WITH ev AS (
    SELECT user_id, CAST(date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS p, event_type
    FROM miles_events
    WHERE event_time IS NOT NULL
)
SELECT p AS month_start,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS MAU,
       CAST(COUNT(DISTINCT CASE WHEN event_type IN ('miles_earned', 'miles_redeemed') THEN user_id END) AS BIGINT) AS core_MAU
FROM ev GROUP BY p
