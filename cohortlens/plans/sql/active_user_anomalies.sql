-- Days whose DAU is more than three population standard deviations from the previous 28 spine days.
WITH ev AS (
    SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
    FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), spine AS (
    SELECT CAST(t AS DATE) AS calendar_date
    FROM generate_series(TIMESTAMP '2025-02-27', TIMESTAMP '2032-12-13', INTERVAL 1 DAY) g(t)
), c AS (
    SELECT event_date, COUNT(DISTINCT user_id) AS n FROM ev GROUP BY event_date
), daily AS (
    SELECT s.calendar_date, CAST(COALESCE(c.n, 0) AS BIGINT) AS DAU
    FROM spine s LEFT JOIN c ON c.event_date = s.calendar_date
), w AS (
    SELECT calendar_date, DAU,
           row_number() OVER (ORDER BY calendar_date) AS rn,
           avg(DAU) OVER (ORDER BY calendar_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_mean,
           stddev_pop(DAU) OVER (ORDER BY calendar_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS baseline_stddev
    FROM daily
)
SELECT calendar_date, DAU, baseline_mean, baseline_stddev,
       CASE WHEN baseline_stddev <> 0 THEN (DAU - baseline_mean) / baseline_stddev END AS z_score,
       COALESCE(abs(CASE WHEN baseline_stddev <> 0 THEN (DAU - baseline_mean) / baseline_stddev END) > 3, false) AS is_anomaly
FROM w WHERE rn > 28
