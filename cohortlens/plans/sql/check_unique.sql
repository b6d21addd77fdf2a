-- Members found on more than one row of the user table.
SELECT user_id AS value, CAST(COUNT(*) AS BIGINT) AS n_records
FROM (SELECT DISTINCT user_id, country FROM miles_events) u
WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
