-- Per load batch: first load time, rows, rows loaded two or more days late, and the longest delay.
WITH r AS (
    SELECT load_batch, loaded_at,
           date_diff('day', CAST(timezone('UTC', event_time) AS DATE), CAST(timezone('UTC', loaded_at) AS DATE)) AS delay
    FROM miles_events
)
SELECT load_batch, min(loaded_at) AS loaded_at, CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(COUNT(*) FILTER (WHERE delay >= 2) AS BIGINT) AS late_rows, CAST(max(delay) AS BIGINT) AS max_delay_days
FROM r GROUP BY load_batch
