-- Monthly cohort triangle: share of each cohort's members active in each later month.
WITH p AS (
    SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS p
    FROM miles_events WHERE user_id IS NOT NULL AND event_time IS NOT NULL
), c AS (
    SELECT user_id, min(p) AS cp FROM p GROUP BY user_id
), r AS (
    SELECT c.cp, CAST((year(p.p) * 12 + month(p.p)) - (year(c.cp) * 12 + month(c.cp)) AS BIGINT) AS since, COUNT(*) AS retained_users FROM p JOIN c USING (user_id) GROUP BY 1, 2
), s AS (
    SELECT cp, COUNT(*) AS cohort_size FROM c GROUP BY cp
)
SELECT r.cp AS cohort_month, r.since AS months_since_cohort, CAST(r.retained_users AS BIGINT) AS retained_users, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(r.retained_users AS DOUBLE) / s.cohort_size AS retention_rate
FROM r JOIN s USING (cp)
