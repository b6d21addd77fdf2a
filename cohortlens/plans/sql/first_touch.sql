-- Cohort date and the smallest non-null country, platform and source among each member's earliest rows.
WITH ft AS (
    SELECT e.user_id, CAST(timezone('UTC', m.t0) AS DATE) AS cohort_date,
           min(e.country) AS first_country, min(e.platform) AS first_platform, min(e.utm_source) AS first_utm_source
    FROM miles_events e
    JOIN (SELECT user_id, min(event_time) AS t0 FROM miles_events
          WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id) m
      ON m.user_id = e.user_id AND m.t0 = e.event_time
    GROUP BY e.user_id, m.t0
)
SELECT * FROM ft
