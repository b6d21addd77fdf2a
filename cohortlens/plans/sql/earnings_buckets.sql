-- First-week earnings value band per member (en dash labels; null sums go to 4000+).
WITH fwe AS (
    SELECT e.user_id, CAST(sum(e.miles_amount) AS DOUBLE) AS first_week_earnings
    FROM miles_events e
    JOIN (SELECT user_id, min(CAST(timezone('UTC', event_time) AS DATE)) AS f FROM miles_events
          WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id) c USING (user_id)
    WHERE e.event_type = 'miles_earned' AND e.event_time IS NOT NULL
      AND CAST(timezone('UTC', e.event_time) AS DATE) >= c.f AND CAST(timezone('UTC', e.event_time) AS DATE) < c.f + 7
    GROUP BY e.user_id
)
SELECT user_id, first_week_earnings,
       CASE WHEN first_week_earnings < 1000 THEN '0–999'
                WHEN first_week_earnings BETWEEN 1000 AND 1499 THEN '1000–1499'
                WHEN first_week_earnings BETWEEN 1500 AND 1999 THEN '1500–1999'
                WHEN first_week_earnings BETWEEN 2000 AND 2999 THEN '2000–2999'
                WHEN first_week_earnings BETWEEN 3000 AND 3999 THEN '3000–3999'
                ELSE '4000+' END AS earnings_bucket
FROM fwe
