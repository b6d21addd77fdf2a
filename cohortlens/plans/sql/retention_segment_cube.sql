-- Day-N retention for every subset of first-touch country, platform and source, with subtotals.
WITH ft AS (
    SELECT e.user_id, CAST(timezone('UTC', m.t0) AS DATE) AS cohort_date,
           min(e.country) AS first_country, min(e.platform) AS first_platform, min(e.utm_source) AS first_utm_source
    FROM miles_events e
    JOIN (SELECT user_id, min(event_time) AS t0 FROM miles_events
          WHERE user_id IS NOT NULL AND event_time IS NOT NULL GROUP BY user_id) m
      ON m.user_id = e.user_id AND m.t0 = e.event_time
    GROUP BY e.user_id, m.t0
), ud AS (
    SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS event_date
    FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), o AS (
    SELECT ft.first_country AS country, ft.first_platform AS platform, ft.first_utm_source AS utm_source,
           CAST(date_diff('day', ft.cohort_date, ud.event_date) AS BIGINT) AS days_since_cohort
    FROM ft JOIN ud USING (user_id)
), r AS (
    SELECT grouping(country) = 0 AS by_country, grouping(platform) = 0 AS by_platform, grouping(utm_source) = 0 AS by_utm_source,
           country, platform, utm_source, days_since_cohort, COUNT(*) AS retained_users
    FROM o
    GROUP BY GROUPING SETS (
        (country, platform, utm_source, days_since_cohort), (country, platform, days_since_cohort),
        (country, utm_source, days_since_cohort), (platform, utm_source, days_since_cohort),
        (country, days_since_cohort), (platform, days_since_cohort), (utm_source, days_since_cohort), (days_since_cohort))
), s AS (
    SELECT grouping(first_country) = 0 AS by_country, grouping(first_platform) = 0 AS by_platform,
           grouping(first_utm_source) = 0 AS by_utm_source,
           first_country AS country, first_platform AS platform, first_utm_source AS utm_source, COUNT(*) AS cohort_size
    FROM ft
    GROUP BY CUBE (first_country, first_platform, first_utm_source)
)
SELECT r.by_country, r.by_platform, r.by_utm_source, r.country, r.platform, r.utm_source, r.days_since_cohort,
       CAST(r.retained_users AS BIGINT) AS retained_users, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(r.retained_users AS DOUBLE) / s.cohort_size AS retention_rate
FROM r JOIN s
  ON r.by_country = s.by_country AND r.by_platform = s.by_platform AND r.by_utm_source = s.by_utm_source
 AND r.country IS NOT DISTINCT FROM s.country AND r.platform IS NOT DISTINCT FROM s.platform
 AND r.utm_source IS NOT DISTINCT FROM s.utm_source
