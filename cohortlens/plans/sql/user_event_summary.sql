-- Per member and event type: rows, miles, distinct categories, first and last event time.
SELECT user_id, event_type, CAST(COUNT(*) AS BIGINT) AS event_count, CAST(sum(miles_amount) AS DOUBLE) AS total_miles,
       CAST(COUNT(DISTINCT transaction_category) AS BIGINT) AS dist_tran_category_count,
       min(event_time) AS first_event, max(event_time) AS last_event
FROM miles_events GROUP BY user_id, event_type
