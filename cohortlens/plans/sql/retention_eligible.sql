-- First-touch retention for country, platform and source, counting only members who joined before 2025-06-01.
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
    SELECT user_id, cohort_date, 'country' AS segment_column, first_country AS segment_value FROM ft
    UNION ALL SELECT user_id, cohort_date, 'platform', first_platform FROM ft
    UNION ALL SELECT user_id, cohort_date, 'utm_source', first_utm_source FROM ft
), e AS (
    SELECT * FROM m WHERE segment_value IS NOT NULL AND cohort_date < DATE '2025-06-01'
), sizes AS (
    SELECT segment_column, segment_value, COUNT(*) AS cohort_size FROM e GROUP BY 1, 2
), r AS (
    SELECT segment_column, segment_value, CAST(date_diff('day', e.cohort_date, ud.event_date) AS BIGINT) AS days_since_cohort,
           COUNT(*) AS retained_users
    FROM e JOIN ud USING (user_id) GROUP BY 1, 2, 3
)
SELECT r.segment_column, r.segment_value, r.days_since_cohort, CAST(r.retained_users AS BIGINT) AS retained_users,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(r.retained_users AS DOUBLE) / s.cohort_size AS retention_rate,
       1 - CAST(r.retained_users AS DOUBLE) / s.cohort_size AS churn_rate
FROM r JOIN sizes s USING (segment_column, segment_value)
