-- Runs of each member's events with pauses of at most 30 minutes.
WITH e AS (
    SELECT DISTINCT event_time, user_id, event_type, transaction_category, miles_amount, platform, utm_source, country
    FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), g AS (
    SELECT *, CASE WHEN event_time - lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM e
), s AS (
    SELECT *, sum(opens) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM g
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (event_type IN ('miles_earned', 'miles_redeemed')) AS primary_actions,
       (min({'t': event_time, 'v': utm_source}) FILTER (utm_source IS NOT NULL)).v AS utm_source,
       (min({'t': event_time, 'v': platform}) FILTER (platform IS NOT NULL)).v AS platform
FROM s GROUP BY user_id, visit
