-- The user table: distinct member and country pairs.
SELECT DISTINCT user_id, country FROM miles_events
