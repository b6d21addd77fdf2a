-- Miles of each earning month that members still hold, oldest spent first.
WITH e AS (
    SELECT user_id, event_type, miles_amount, CAST(date_trunc('month', CAST(timezone('UTC', event_time) AS DATE)) AS DATE) AS m
    FROM miles_events
    WHERE event_type IN ('miles_earned', 'miles_redeemed') AND user_id IS NOT NULL AND event_time IS NOT NULL AND miles_amount > 0
), spent AS (
    SELECT user_id, sum(miles_amount) AS spent FROM e WHERE event_type = 'miles_redeemed' GROUP BY user_id
), earned AS (
    SELECT user_id, m, sum(miles_amount) AS earned FROM e WHERE event_type = 'miles_earned' GROUP BY user_id, m
), older AS (
    SELECT a.user_id, a.m, a.earned, coalesce((SELECT sum(b.earned) FROM earned b WHERE b.user_id = a.user_id AND b.m < a.m), 0) AS older
    FROM earned a
)
SELECT m AS earned_month, count(*) AS members, sum(earned) AS earned_miles,
       sum(earned - least(earned, greatest(0, coalesce(spent, 0) - older))) AS outstanding_miles
FROM older LEFT JOIN spent USING (user_id) GROUP BY m
