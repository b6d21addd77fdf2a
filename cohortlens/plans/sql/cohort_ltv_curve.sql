-- Cumulative miles earned per member of each cohort month, by days since cohort date.
WITH ev AS (
    SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type, miles_amount
    FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), c AS (
    SELECT user_id, min(event_date) AS cohort_date FROM ev GROUP BY user_id
), d AS (
    SELECT CAST(date_trunc('month', c.cohort_date) AS DATE) AS cohort_month,
           CAST(date_diff('day', c.cohort_date, ev.event_date) AS BIGINT) AS days_since_cohort,
           CAST(COALESCE(sum(CASE WHEN ev.event_type = 'miles_earned' THEN ev.miles_amount END), 0) AS DOUBLE) AS earned_miles
    FROM ev JOIN c USING (user_id) GROUP BY 1, 2
), s AS (
    SELECT CAST(date_trunc('month', cohort_date) AS DATE) AS cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1
)
SELECT d.cohort_month, d.days_since_cohort, d.earned_miles,
       sum(d.earned_miles) OVER (PARTITION BY d.cohort_month ORDER BY d.days_since_cohort
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_miles,
       CAST(s.cohort_size AS BIGINT) AS cohort_size,
       sum(d.earned_miles) OVER (PARTITION BY d.cohort_month ORDER BY d.days_since_cohort
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / s.cohort_size AS miles_per_member
FROM d JOIN s USING (cohort_month)
