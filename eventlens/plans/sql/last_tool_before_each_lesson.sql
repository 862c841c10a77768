-- Top five tools used last before every distinct qualifying lesson of April 2023 funnel users.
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
),
ranked AS (
    SELECT c.user_id, e.tool_id,
           row_number() OVER (PARTITION BY c.user_id, c.c ORDER BY epoch_us(e.occurred_at) DESC, e.tool_id DESC NULLS LAST) AS rn
    FROM c JOIN tracked_events e ON e.user_id = c.user_id
    WHERE e.event = 'Used AI Tool' AND epoch_us(e.occurred_at) < c.c
)
SELECT tool_id, count(*)::BIGINT AS used_before_create FROM ranked WHERE rn = 1
GROUP BY tool_id ORDER BY used_before_create DESC, tool_id ASC NULLS LAST LIMIT 5
