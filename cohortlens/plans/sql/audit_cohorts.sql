-- First-touch cohort dates against each member's earliest event date.
WITH a AS (
    SELECT user_id, CAST(timezone('UTC', min(event_time)) AS DATE) AS cohort_date
    FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id
), b AS (
    SELECT user_id, min(CAST(timezone('UTC', event_time) AS DATE)) AS expected_date
    FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id
)
SELECT COALESCE(a.user_id, b.user_id) AS user_id, a.cohort_date, b.expected_date,
       a.cohort_date IS NOT DISTINCT FROM b.expected_date AS matches
FROM a FULL JOIN b ON a.user_id = b.user_id
