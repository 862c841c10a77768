-- Per onboarded user, the first lesson strictly after first onboarding and whether a tool came first.
WITH s AS (
    SELECT user_id, min(occurred_at) AS onboarded_at, min(epoch_us(occurred_at)) AS s
    FROM tracked_events WHERE event = 'Finish onboarding' GROUP BY 1
),
l AS (
    SELECT s.user_id, min(e.occurred_at) AS first_lesson_at, min(epoch_us(e.occurred_at)) AS c
    FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE e.event = 'Create Lesson' AND epoch_us(e.occurred_at) > s.s GROUP BY 1
)
SELECT s.user_id, s.onboarded_at, l.first_lesson_at,
       CAST((l.c - s.s) // 1000000 AS BIGINT) AS seconds_to_lesson,
       coalesce(EXISTS (SELECT 1 FROM tracked_events e WHERE e.user_id = s.user_id AND e.event = 'Used AI Tool'
                        AND epoch_us(e.occurred_at) >= s.s AND epoch_us(e.occurred_at) < l.c), false) AS used_tool_before
FROM s LEFT JOIN l USING (user_id)
