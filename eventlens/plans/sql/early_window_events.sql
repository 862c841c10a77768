-- Rows and first time per user and event type on days 1 to 6 after first onboarding.
WITH s AS (SELECT user_id, min(epoch_us(occurred_at)) AS s FROM tracked_events WHERE event = 'Finish onboarding' GROUP BY 1)
SELECT s.user_id, e.event, count(*)::BIGINT AS events, min(e.occurred_at) AS first_at
FROM s JOIN tracked_events e ON e.user_id = s.user_id
WHERE epoch_us(e.occurred_at) BETWEEN s.s + 86400000000 AND s.s + 6 * 86400000000
GROUP BY 1, 2
