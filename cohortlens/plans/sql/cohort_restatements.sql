-- Members whose cohort date moved because rows loaded after 2026-01-01 00:00 UTC reached back before it.
WITH c AS (
    SELECT user_id,
           min(CAST(timezone('UTC', event_time) AS DATE)) FILTER (WHERE loaded_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00') AS cohort_before,
           min(CAST(timezone('UTC', event_time) AS DATE)) AS cohort_after
    FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id
)
SELECT * FROM c WHERE cohort_before IS NOT NULL AND cohort_before <> cohort_after
