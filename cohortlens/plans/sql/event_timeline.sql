-- Every event as member, date and type, in member and date order.
SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type
FROM miles_events ORDER BY user_id NULLS FIRST, event_date NULLS FIRST
