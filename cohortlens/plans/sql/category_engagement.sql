-- Monthly reach and miles per category for earns and redeems dated before 2025-06-01.
WITH i AS (
    SELECT CAST(date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS event_month,
           CASE WHEN event_type = 'miles_earned' THEN 'earned' ELSE 'redeemed' END AS action_type,
           transaction_category, user_id, miles_amount
    FROM miles_events
    WHERE event_type IN ('miles_earned', 'miles_redeemed') AND CAST(timezone('UTC', event_time) AS DATE) < DATE '2025-06-01'
), g AS (
    SELECT event_month, action_type, transaction_category, COUNT(DISTINCT user_id) AS users,
           CAST(sum(miles_amount) AS DOUBLE) AS total_miles, COUNT(*) AS events
    FROM i GROUP BY 1, 2, 3
), t AS (
    SELECT event_month, COUNT(DISTINCT user_id) AS total_active_users FROM i GROUP BY 1
)
SELECT g.event_month, g.action_type, g.transaction_category, CAST(g.users AS BIGINT) AS users,
       CAST(t.total_active_users AS BIGINT) AS total_active_users,
       CAST(g.users AS DOUBLE) / NULLIF(t.total_active_users, 0) AS engagement_rate,
       g.total_miles, g.total_miles / NULLIF(g.users, 0) AS avg_miles_per_user,
       g.total_miles / NULLIF(g.events, 0) AS avg_miles_per_event
FROM g JOIN t USING (event_month)
