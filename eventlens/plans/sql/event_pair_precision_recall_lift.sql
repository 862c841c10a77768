-- Precision, recall and lift of each early event pair with support of at least five users.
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
tot AS (SELECT (SELECT count(*) FROM s) AS n, (SELECT count(*) FROM r) AS rr),
agg AS (
    SELECT e1 || ' + ' || e2 AS event_pair, count(*) AS n, count(r.user_id) AS ret
    FROM pairs LEFT JOIN r USING (user_id) GROUP BY e1, e2 HAVING count(*) >= 5
)
SELECT event_pair, ret / agg.n AS precision,
       CASE WHEN tot.rr > 0 THEN ret / tot.rr END AS recall,
       CASE WHEN tot.rr > 0 THEN (ret / agg.n) / (tot.rr / tot.n) END AS lift
FROM agg, tot
