-- WAU: active and core members per week with events.
WITH ev AS (
    SELECT user_id, CAST(date_trunc('week', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS p, event_type
    FROM miles_events
    WHERE event_time IS NOT NULL
)
SELECT p AS week_start,
       CAST(COUNT(DISTINCT user_id) AS BIGINT) AS WAU,
       CAST(COUNT(DISTINCT CASE WHEN event_type IN ('miles_earned', 'miles_redeemed') THEN user_id END) AS BIGINT) AS core_WAU
FROM ev GROUP BY p
