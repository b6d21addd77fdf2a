-- Day-N retention and churn over all members.
WITH ud AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
    FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), c AS (
    SELECT user_id, min(event_date) AS cohort_date FROM ud GROUP BY user_id
), r AS (
    SELECT CAST(date_diff('day', c.cohort_date, ud.event_date) AS BIGINT) AS days_since_cohort, COUNT(*) AS retained_users
    FROM ud JOIN c USING (user_id) GROUP BY 1
)
SELECT days_since_cohort, CAST(retained_users AS BIGINT) AS retained_users, CAST(n AS BIGINT) AS cohort_size,
       retained_users / n AS retention_rate, 1 - retained_users / n AS churn_rate
FROM r, (SELECT CAST(COUNT(*) AS DOUBLE) AS n FROM c) s
