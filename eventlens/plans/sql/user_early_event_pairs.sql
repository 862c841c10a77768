-- Per user, each pair of distinct event types done on days 1 to 6 after first onboarding.
WITH s AS (SELECT user_id, min(epoch_us(occurred_at)) AS s FROM tracked_events WHERE event = 'Finish onboarding' GROUP BY 1),
early AS (
    SELECT DISTINCT s.user_id, e.event FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE epoch_us(e.occurred_at) BETWEEN s.s + 86400000000 AND s.s + 6 * 86400000000
),
r AS (
    SELECT DISTINCT s.user_id FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE epoch_us(e.occurred_at) BETWEEN s.s + 7 * 86400000000 AND s.s + 13 * 86400000000
)
SELECT a.user_id, a.event AS event1, b.event AS event2, a.user_id IN (SELECT user_id FROM r) AS retained
FROM early a JOIN early b ON a.user_id = b.user_id AND a.event < b.event
