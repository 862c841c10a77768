-- Four-step April 2023 funnel ending with sharing the lesson.
WITH a AS (
    SELECT user_id, min(epoch_us(occurred_at)) AS t FROM tracked_events
    WHERE event = 'Finish onboarding'
      AND epoch_us(occurred_at) >= epoch_us(TIMESTAMP '2023-04-01') AND epoch_us(occurred_at) < epoch_us(TIMESTAMP '2023-05-01')
    GROUP BY 1
),
s2 AS (
    SELECT DISTINCT e.user_id, epoch_us(e.occurred_at) AS t FROM a JOIN tracked_events e ON e.user_id = a.user_id
    WHERE e.event = 'Used AI Tool' AND epoch_us(e.occurred_at) > a.t AND epoch_us(e.occurred_at) <= a.t + 15 * 86400000000
),
s3 AS (
    SELECT DISTINCT e.user_id, epoch_us(e.occurred_at) AS t FROM s2 JOIN tracked_events e ON e.user_id = s2.user_id
    WHERE e.event = 'Create Lesson' AND epoch_us(e.occurred_at) > s2.t AND epoch_us(e.occurred_at) <= s2.t + 15 * 86400000000
),
s4 AS (
    SELECT DISTINCT e.user_id, epoch_us(e.occurred_at) AS t FROM s3 JOIN tracked_events e ON e.user_id = s3.user_id
    WHERE e.event = 'Share Lesson' AND epoch_us(e.occurred_at) > s3.t AND epoch_us(e.occurred_at) <= s3.t + 15 * 86400000000
)
SELECT 1 AS step_index, 'Finish onboarding' AS step, (SELECT count(DISTINCT user_id) FROM a)::BIGINT AS users
UNION ALL SELECT 2, 'Used AI Tool', (SELECT count(DISTINCT user_id) FROM s2)::BIGINT
UNION ALL SELECT 3, 'Create Lesson', (SELECT count(DISTINCT user_id) FROM s3)::BIGINT
UNION ALL SELECT 4, 'Share Lesson', (SELECT count(DISTINCT user_id) FROM s4)::BIGINT
