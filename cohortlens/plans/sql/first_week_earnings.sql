-- Miles each member earned in the seven days starting on their cohort date.
WITH fwe AS (
    SELECT e.user_id, CAST(sum(e.miles_amount) AS DOUBLE) AS first_week_earnings
    FROM miles_events e
    JOIN (SELECT user_id, min(CAST(timezone('UTC', event_time) AS DATE)) AS f FROM miles_events
          WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id) c USING (user_id)
    WHERE e.event_type = 'miles_earned' AND e.event_time IS NOT NULL
      AND CAST(timezone('UTC', e.event_time) AS DATE) >= c.f AND CAST(timezone('UTC', e.event_time) AS DATE) < c.f + 7
    GROUP BY e.user_id
)
SELECT * FROM fwe
