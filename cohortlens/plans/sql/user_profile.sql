-- Per member: cohort date and the smallest non-null source, platform and country.
SELECT user_id, CAST(timezone('UTC', min(event_time)) AS DATE) AS cohort_date,
       min(utm_source) AS utm_source, min(platform) AS platform, min(country) AS country
FROM miles_events GROUP BY user_id
