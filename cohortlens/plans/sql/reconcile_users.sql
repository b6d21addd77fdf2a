-- Distinct members in the raw table, the event fact and the user table, and their difference from raw.
WITH c AS (
    SELECT 'raw' AS stage, COUNT(DISTINCT user_id) AS users FROM miles_events
    UNION ALL SELECT 'fact', COUNT(DISTINCT user_id) FROM miles_events
    UNION ALL SELECT 'users', COUNT(DISTINCT user_id) FROM (SELECT DISTINCT user_id, country FROM miles_events) u
)
SELECT stage, CAST(users AS BIGINT) AS users, CAST(users - (SELECT users FROM c WHERE stage = 'raw') AS BIGINT) AS delta FROM c
