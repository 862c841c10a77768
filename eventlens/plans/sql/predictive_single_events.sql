-- Single early event types with support of at least five users, scored like pairs.
WITH s AS (SELECT user_id, min(epoch_us(occurred_at)) AS s FROM tracked_events WHERE event = 'Finish onboarding' GROUP BY 1),
early AS (
    SELECT DISTINCT s.user_id, e.event FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE epoch_us(e.occurred_at) BETWEEN s.s + 86400000000 AND s.s + 6 * 86400000000
),
r AS (
    SELECT DISTINCT s.user_id FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE epoch_us(e.occurred_at) BETWEEN s.s + 7 * 86400000000 AND s.s + 13 * 86400000000
),
agg AS (SELECT event, count(*) AS n, count(r.user_id) AS ret FROM early LEFT JOIN r USING (user_id) GROUP BY 1 HAVING count(*) >= 5)
SELECT event, n::BIGINT AS users, ret::BIGINT AS retained, round_even(ret / n, 3) AS retention_rate,
       round_even(ret / n * ln(n), 3) AS predictive_power_score
FROM agg
