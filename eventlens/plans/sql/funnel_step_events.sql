-- Per April 2023 funnel user: anchor, first qualifying tool use and lesson, number of lesson times.
WITH a AS (
    SELECT user_id, min(occurred_at) AS anchor_at, min(epoch_us(occurred_at)) AS a FROM tracked_events
    WHERE event = 'Finish onboarding'
      AND epoch_us(occurred_at) >= epoch_us(TIMESTAMP '2023-04-01') AND epoch_us(occurred_at) < epoch_us(TIMESTAMP '2023-05-01')
    GROUP BY 1
),
p AS (
    SELECT DISTINCT e.user_id, e.occurred_at AS pt, epoch_us(e.occurred_at) AS p FROM a JOIN tracked_events e ON e.user_id = a.user_id
    WHERE e.event = 'Used AI Tool' AND epoch_us(e.occurred_at) > a.a AND epoch_us(e.occurred_at) <= a.a + 15 * 86400000000
),
c AS (
    SELECT DISTINCT e.user_id, e.occurred_at AS c FROM p JOIN tracked_events e ON e.user_id = p.user_id
    WHERE e.event = 'Create Lesson' AND epoch_us(e.occurred_at) > p.p AND epoch_us(e.occurred_at) <= p.p + 15 * 86400000000
)
SELECT a.user_id, a.anchor_at,
       (SELECT min(pt) FROM p WHERE p.user_id = a.user_id) AS first_tool_at,
       (SELECT min(c) FROM c WHERE c.user_id = a.user_id) AS first_lesson_at,
       (SELECT count(*) FROM c WHERE c.user_id = a.user_id)::BIGINT AS qualifying_lessons
FROM a
