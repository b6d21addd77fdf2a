-- Each member's cohort date: the UTC date of their first event of any type.
SELECT user_id, min(CAST(timezone('UTC', event_time) AS DATE)) AS cohort_date
FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY user_id
