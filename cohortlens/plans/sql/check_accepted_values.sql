-- Event types outside the five accepted values, with their row counts.
SELECT event_type AS value, CAST(COUNT(*) AS BIGINT) AS n_records
FROM miles_events
WHERE event_type IS NOT NULL AND event_type NOT IN ('miles_earned', 'miles_redeemed', 'like', 'share', 'reward_search')
GROUP BY event_type
