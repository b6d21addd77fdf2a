-- Events recorded on two or more raw rows, with copies and distinct load batches.
SELECT event_time, user_id, event_type, transaction_category, miles_amount, platform, utm_source, country, CAST(COUNT(*) AS BIGINT) AS copies, CAST(COUNT(DISTINCT load_batch) AS BIGINT) AS load_batches
FROM miles_events GROUP BY ALL HAVING COUNT(*) >= 2
