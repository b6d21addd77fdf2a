-- One row per distinct event with its copy count and earliest load time.
SELECT event_time, user_id, event_type, transaction_category, miles_amount, platform, utm_source, country, CAST(COUNT(*) AS BIGINT) AS copies, min(loaded_at) AS first_loaded_at
FROM miles_events GROUP BY ALL
