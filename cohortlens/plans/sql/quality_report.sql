-- Failure counts of the nine declared tests on the event fact and the user table.
WITH fact AS (
    SELECT user_id, event_time, CAST(timezone('UTC', event_time) AS DATE) AS event_date, event_type,
           CASE WHEN event_type IN ('miles_earned', 'miles_redeemed') THEN 'primary_action'
                WHEN event_type IN ('like', 'share', 'reward_search') THEN 'secondary_action'
                ELSE 'NA' END AS event_flag,
           transaction_category, miles_amount, platform, utm_source, country
    FROM miles_events
), u AS (
    SELECT DISTINCT user_id, country FROM miles_events
), t AS (
    SELECT 'dim_users' AS model, 'user_id' AS column_name, 'unique' AS check_name,
           (SELECT COUNT(*) FROM (SELECT user_id FROM u WHERE user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1) x) AS failures
    UNION ALL SELECT 'dim_users', 'user_id', 'not_null', (SELECT COUNT(*) FROM u WHERE user_id IS NULL)
    UNION ALL SELECT 'fct_events', 'user_id', 'not_null', (SELECT COUNT(*) FROM fact WHERE user_id IS NULL)
    UNION ALL SELECT 'fct_events', 'event_time', 'not_null', (SELECT COUNT(*) FROM fact WHERE event_time IS NULL)
    UNION ALL SELECT 'fct_events', 'event_date', 'not_null', (SELECT COUNT(*) FROM fact WHERE event_date IS NULL)
    UNION ALL SELECT 'fct_events', 'event_type', 'not_null', (SELECT COUNT(*) FROM fact WHERE event_type IS NULL)
    UNION ALL SELECT 'fct_events', 'event_type', 'accepted_values',
        (SELECT COUNT(*) FROM fact WHERE event_type NOT IN ('miles_earned', 'miles_redeemed', 'like', 'share', 'reward_search'))
    UNION ALL SELECT 'fct_events', 'event_flag', 'accepted_values',
        (SELECT COUNT(*) FROM fact WHERE event_flag NOT IN ('primary_action', 'secondary_action', 'NA'))
    UNION ALL SELECT 'fct_events', 'country', 'not_null', (SELECT COUNT(*) FROM fact WHERE country IS NULL)
)
SELECT model, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM t
