-- Status of each member's active periods (primary actions only): new, retained or resurrected.
WITH p AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS p
    FROM miles_events
    WHERE event_type IN ('miles_earned', 'miles_redeemed') AND user_id IS NOT NULL AND event_time IS NOT NULL
), l AS (
    SELECT user_id, p, lag(p) OVER (PARTITION BY user_id ORDER BY p) AS prev FROM p
)
SELECT p AS calendar_date, user_id,
       CASE WHEN prev IS NULL THEN 'new' WHEN date_diff('day', prev, p) = 1 THEN 'retained' ELSE 'resurrected' END AS user_status
FROM l
