-- Day-N retention per first-week earnings band, counting activity dated before 2025-06-01.
WITH fwe AS (
    SELECT e.user_id, CAST(sum(e.miles_amount) AS DOUBLE) AS first_week_earnings
    FROM miles_events e
    JOIN (SELECT user_id, min(CAST(timezone('UTC', event_time) AS DATE)) AS f FROM miles_events
          WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id) c USING (user_id)
    WHERE e.event_type = 'miles_earned' AND e.event_time IS NOT NULL
      AND CAST(timezone('UTC', e.event_time) AS DATE) >= c.f AND CAST(timezone('UTC', e.event_time) AS DATE) < c.f + 7
    GROUP BY e.user_id
), ud AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
    FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), b AS (
    SELECT user_id, CASE WHEN first_week_earnings < 1000 THEN '0–999'
                WHEN first_week_earnings BETWEEN 1000 AND 1499 THEN '1000–1499'
                WHEN first_week_earnings BETWEEN 1500 AND 1999 THEN '1500–1999'
                WHEN first_week_earnings BETWEEN 2000 AND 2999 THEN '2000–2999'
                WHEN first_week_earnings BETWEEN 3000 AND 3999 THEN '3000–3999'
                ELSE '4000+' END AS earnings_bucket FROM fwe
), f AS (
    SELECT user_id, min(event_date) AS f FROM ud GROUP BY user_id
), r AS (
    SELECT b.earnings_bucket, CAST(date_diff('day', f.f, ud.event_date) AS BIGINT) AS d, COUNT(*) AS retained_users
    FROM ud JOIN f USING (user_id) JOIN b USING (user_id)
    WHERE ud.event_date < DATE '2025-06-01'
    GROUP BY 1, 2
), s AS (
    SELECT earnings_bucket, COUNT(*) AS cohort_size FROM b GROUP BY 1
)
SELECT r.earnings_bucket, r.d AS days_since_first_event, CAST(r.retained_users AS BIGINT) AS retained_users,
       CAST(s.cohort_size AS BIGINT) AS cohort_size, CAST(r.retained_users AS DOUBLE) / s.cohort_size AS retention_rate
FROM r JOIN s USING (earnings_bucket)
