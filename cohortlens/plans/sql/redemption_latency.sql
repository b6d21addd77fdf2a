-- Days from each earn day to the member's next redeem day, summarised per month of earning.
WITH d AS (
    SELECT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
           bool_or(event_type = 'miles_earned') AS earned,
           bool_or(event_type = 'miles_redeemed') AS redeemed
    FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2
), e AS (
    SELECT e.user_id, e.event_date,
           CAST(date_diff('day', e.event_date,
                (SELECT min(r.event_date) FROM d r
                 WHERE r.user_id = e.user_id AND r.redeemed AND r.event_date >= e.event_date)) AS BIGINT) AS latency
    FROM d e WHERE e.earned
)
SELECT CAST(date_trunc('month', event_date) AS DATE) AS earn_month,
       CAST(COUNT(*) AS BIGINT) AS earn_days,
       CAST(COUNT(latency) AS BIGINT) AS redeemed_days,
       CAST(COUNT(*) FILTER (WHERE latency <= 7) AS BIGINT) AS redeemed_within_7,
       CAST(COUNT(*) FILTER (WHERE latency <= 30) AS BIGINT) AS redeemed_within_30,
       avg(CAST(latency AS DOUBLE)) AS avg_days_to_redeem
FROM e GROUP BY 1
