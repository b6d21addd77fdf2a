-- Daily growth accounting with every date between the first and last active one, zero-filled.
WITH p AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS p
    FROM miles_events
    WHERE event_type IN ('miles_earned', 'miles_redeemed') AND user_id IS NOT NULL AND event_time IS NOT NULL
), l AS (
    SELECT user_id, p, lag(p) OVER (PARTITION BY user_id ORDER BY p) AS prev FROM p
), c AS (
    SELECT p,
           COUNT(*) FILTER (WHERE prev IS NULL) AS new_users,
           COUNT(*) FILTER (WHERE date_diff('day', prev, p) = 1) AS retained_users,
           COUNT(*) FILTER (WHERE date_diff('day', prev, p) > 1) AS resurrected_users,
           COUNT(*) AS active
    FROM l GROUP BY p
), spine AS (
    SELECT CAST(d AS DATE) AS calendar_date
    FROM (SELECT min(p) AS lo, max(p) AS hi FROM c) b,
         generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) t(d)
), f AS (
    SELECT s.calendar_date,
           COALESCE(c.new_users, 0) AS new_users,
           COALESCE(c.retained_users, 0) AS retained_users,
           COALESCE(c.resurrected_users, 0) AS resurrected_users,
           COALESCE(c.active, 0) AS active
    FROM spine s LEFT JOIN c ON c.p = s.calendar_date
), w AS (
    SELECT *, lag(active) OVER (ORDER BY calendar_date) - retained_users AS churned FROM f
)
SELECT calendar_date,
       CAST(new_users AS BIGINT) AS new_users,
       CAST(retained_users AS BIGINT) AS retained_users,
       CAST(resurrected_users AS BIGINT) AS resurrected_users,
       CAST(active AS BIGINT) AS current_dau,
       CAST(churned AS BIGINT) AS churned_users,
       CAST(new_users + resurrected_users AS DOUBLE) / NULLIF(churned, 0) AS quick_ratio
FROM w
