-- Top 100 pairs of event types done on days 1 to 6 after first onboarding, by rate * ln(support).
WITH s AS (SELECT user_id, min(epoch_us(occurred_at)) AS s FROM tracked_events WHERE event = 'Finish onboarding' GROUP BY 1),
early AS (
    SELECT DISTINCT s.user_id, e.event FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE epoch_us(e.occurred_at) BETWEEN s.s + 86400000000 AND s.s + 6 * 86400000000
),
pairs AS (SELECT a.user_id, a.event AS e1, b.event AS e2 FROM early a JOIN early b ON a.user_id = b.user_id AND a.event < b.event),
r AS (
    SELECT DISTINCT s.user_id FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE epoch_us(e.occurred_at) BETWEEN s.s + 7 * 86400000000 AND s.s + 13 * 86400000000
),
agg AS (
    SELECT e1 || ' + ' || e2 AS event_pair, count(*) AS n, count(r.user_id) AS ret
    FROM pairs LEFT JOIN r USING (user_id) GROUP BY e1, e2 HAVING count(*) >= 5
)
SELECT event_pair, n::BIGINT AS users_with_pair, ret::BIGINT AS retained,
       round_even(ret / n, 3) AS retention_rate, round_even(ret / n * ln(n), 3) AS predictive_power_score
FROM agg ORDER BY predictive_power_score DESC, event_pair LIMIT 100
