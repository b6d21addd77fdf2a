-- Members back after a month or more without a primary action, by the source and platform of their first event.
WITH p AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS p
    FROM miles_events
    WHERE event_type IN ('miles_earned', 'miles_redeemed') AND user_id IS NOT NULL AND event_time IS NOT NULL
), l AS (
    SELECT user_id, p, lag(p) OVER (PARTITION BY user_id ORDER BY p) AS prev FROM p
), ft AS (
    SELECT e.user_id, min(CAST(timezone('UTC', m.t0) AS DATE)) AS cohort_date, min(e.platform) AS first_platform, min(e.utm_source) AS first_utm_source
    FROM miles_events e
    JOIN (SELECT user_id, min(event_time) AS t0 FROM miles_events
          WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id) m
      ON m.user_id = e.user_id AND m.t0 = e.event_time
    GROUP BY e.user_id
)
SELECT p AS current_month, first_utm_source, first_platform, count(*) AS resurrected_users
FROM l JOIN ft USING (user_id)
WHERE p > prev + INTERVAL 1 MONTH
GROUP BY ALL
