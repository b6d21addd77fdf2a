-- Distinct active dates of member u_00000042 in ascending order.
SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM miles_events WHERE user_id = 'u_00000042'
ORDER BY event_date NULLS FIRST
