-- Countries of each member over time.
WITH t AS (
    SELECT CASE WHEN event_time <> TIMESTAMPTZ '1970-01-01 00:00:00+00' AND event_time <= loaded_at THEN event_time END AS event_time,
           nullif(trim(user_id, E' \t\r\n'), '') AS u, nullif(trim(event_type, E' \t\r\n'), '') AS e,
           nullif(trim(transaction_category, E' \t\r\n'), '') AS c, miles_amount, nullif(trim(platform, E' \t\r\n'), '') AS p,
           nullif(trim(utm_source, E' \t\r\n'), '') AS utm_source, nullif(trim(country, E' \t\r\n'), '') AS k
    FROM miles_events
), n AS (
    SELECT DISTINCT event_time, translate(u, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS user_id,
           translate(e, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS event_type,
           translate(c, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS transaction_category, miles_amount,
           CASE translate(p, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                WHEN 'ios' THEN 'iOS' WHEN 'android' THEN 'Android' WHEN 'web' THEN 'web' ELSE p END AS platform,
           utm_source,
           CASE translate(k, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
                WHEN 'SINGAPORE' THEN 'SG' WHEN 'MALAYSIA' THEN 'MY'
                ELSE translate(k, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') END AS country
    FROM t
), clean AS (
    SELECT * FROM n
    WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND country IS NOT NULL
      AND event_type IN ('miles_earned', 'miles_redeemed', 'like', 'share', 'reward_search')
), p AS (
    SELECT user_id, event_time, min(country) AS country FROM clean GROUP BY ALL
), c AS (
    SELECT *, lag(country) OVER (PARTITION BY user_id ORDER BY event_time) AS before FROM p
)
SELECT user_id, country, event_time AS valid_from, lead(event_time) OVER w AS valid_to, lead(event_time) OVER w IS NULL AS is_current
FROM c WHERE before IS DISTINCT FROM country
WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
