-- Three-step April 2023 funnel; each later step within 15 days of any earlier-step time.
WITH a AS (
    SELECT user_id, min(epoch_us(occurred_at)) AS a FROM tracked_events
    WHERE event = 'Finish onboarding'
      AND epoch_us(occurred_at) >= epoch_us(TIMESTAMP '2023-04-01') AND epoch_us(occurred_at) < epoch_us(TIMESTAMP '2023-05-01')
    GROUP BY 1
),
p AS (
    SELECT DISTINCT e.user_id, epoch_us(e.occurred_at) AS p FROM a JOIN tracked_events e ON e.user_id = a.user_id
    WHERE e.event = 'Used AI Tool' AND epoch_us(e.occurred_at) > a.a AND epoch_us(e.occurred_at) <= a.a + 15 * 86400000000
),
c AS (
    SELECT DISTINCT e.user_id, epoch_us(e.occurred_at) AS c FROM p JOIN tracked_events e ON e.user_id = p.user_id
    WHERE e.event = 'Create Lesson' AND epoch_us(e.occurred_at) > p.p AND epoch_us(e.occurred_at) <= p.p + 15 * 86400000000
)
SELECT 'Finish onboarding' AS step, (SELECT count(DISTINCT user_id) FROM a)::BIGINT AS users
UNION ALL SELECT 'Used AI Tool', (SELECT count(DISTINCT user_id) FROM p)::BIGINT
UNION ALL SELECT 'Create Lesson', (SELECT count(DISTINCT user_id) FROM c)::BIGINT
