-- Day-N retention by first-touch country; members who joined before 2025-06-01 count as retained.
WITH ft AS (
    SELECT e.user_id, CAST(timezone('UTC', m.t0) AS DATE) AS cohort_date,
           min(e.country) AS first_country, min(e.platform) AS first_platform, min(e.utm_source) AS first_utm_source
    FROM miles_events e
    JOIN (SELECT user_id, min(event_time) AS t0 FROM miles_events
          WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id) m
      ON m.user_id = e.user_id AND m.t0 = e.event_time
    GROUP BY e.user_id, m.t0
), ud AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
    FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), m AS (
    SELECT user_id, cohort_date, first_country AS seg FROM ft WHERE first_country IS NOT NULL
), sizes AS (
    SELECT seg, COUNT(*) AS cohort_size FROM m GROUP BY seg
), r AS (
    SELECT CAST(date_diff('day', m.cohort_date, ud.event_date) AS BIGINT) AS days_since_cohort, m.seg, COUNT(*) AS retained_users
    FROM m JOIN ud USING (user_id)
    WHERE m.cohort_date < DATE '2025-06-01'
    GROUP BY 1, 2
)
SELECT r.days_since_cohort, r.seg AS country, CAST(r.retained_users AS BIGINT) AS retained_users,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(r.retained_users AS DOUBLE) / s.cohort_size AS retention_rate,
       1 - CAST(r.retained_users AS DOUBLE) / s.cohort_size AS churn_rate
FROM r JOIN sizes s ON s.seg = r.seg
