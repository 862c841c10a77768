-- The three-step funnel per calendar month of the onboarding anchor.
WITH a AS (
    SELECT user_id, CAST(date_trunc('month', occurred_at AT TIME ZONE 'UTC') AS DATE) AS month,
           min(epoch_us(occurred_at)) AS a
    FROM tracked_events WHERE event = 'Finish onboarding' GROUP BY 1, 2
),
p AS (
    SELECT DISTINCT a.user_id, a.month, epoch_us(e.occurred_at) AS p FROM a JOIN tracked_events e ON e.user_id = a.user_id
    WHERE e.event = 'Used AI Tool' AND epoch_us(e.occurred_at) > a.a AND epoch_us(e.occurred_at) <= a.a + 15 * 86400000000
),
c AS (
    SELECT DISTINCT p.user_id, p.month FROM p JOIN tracked_events e ON e.user_id = p.user_id
    WHERE e.event = 'Create Lesson' AND epoch_us(e.occurred_at) > p.p AND epoch_us(e.occurred_at) <= p.p + 15 * 86400000000
),
m AS (SELECT DISTINCT month FROM a)
SELECT m.month, 'Finish onboarding' AS step, (SELECT count(*) FROM a WHERE a.month = m.month)::BIGINT AS users FROM m
UNION ALL SELECT m.month, 'Used AI Tool', (SELECT count(DISTINCT user_id) FROM p WHERE p.month = m.month)::BIGINT FROM m
UNION ALL SELECT m.month, 'Create Lesson', (SELECT count(DISTINCT user_id) FROM c WHERE c.month = m.month)::BIGINT FROM m
