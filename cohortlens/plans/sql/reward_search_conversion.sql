-- Members searching for rewards, and those who redeem later within 168 hours.
WITH s AS (
    SELECT user_id, event_time, platform, CAST(date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS search_month
    FROM miles_events WHERE event_type = 'reward_search' AND user_id IS NOT NULL AND event_time IS NOT NULL
), r AS (
    SELECT DISTINCT user_id, event_time AS t FROM miles_events WHERE event_type = 'miles_redeemed' AND user_id IS NOT NULL AND event_time IS NOT NULL
), n AS (
    SELECT s.*, r.t FROM s ASOF LEFT JOIN r ON s.user_id = r.user_id AND s.event_time < r.t
)
SELECT search_month, platform, count(DISTINCT user_id) AS searchers,
       count(DISTINCT CASE WHEN t <= event_time + INTERVAL 168 HOURS THEN user_id END) AS converted,
       count(DISTINCT CASE WHEN t <= event_time + INTERVAL 168 HOURS THEN user_id END) / count(DISTINCT user_id) AS conversion_rate
FROM n GROUP BY search_month, platform
