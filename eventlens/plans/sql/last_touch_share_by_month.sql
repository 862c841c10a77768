-- Share of each month's lessons by last-touch tool.
WITH l AS (SELECT DISTINCT user_id, occurred_at AS lesson_at FROM tracked_events WHERE event = 'Create Lesson'),
ranked AS (
    SELECT l.user_id, l.lesson_at, e.tool_id,
           row_number() OVER (PARTITION BY l.user_id, l.lesson_at ORDER BY epoch_us(e.occurred_at) DESC NULLS LAST, e.tool_id DESC NULLS LAST) AS rn
    FROM l LEFT JOIN tracked_events e
      ON e.user_id = l.user_id AND e.event = 'Used AI Tool' AND epoch_us(e.occurred_at) < epoch_us(l.lesson_at)
),
g AS (
    SELECT CAST(date_trunc('month', lesson_at AT TIME ZONE 'UTC') AS DATE) AS lesson_month, tool_id, count(*) AS lessons
    FROM ranked WHERE rn = 1 GROUP BY 1, 2
)
SELECT lesson_month, tool_id, lessons::BIGINT AS lessons, lessons / sum(lessons) OVER (PARTITION BY lesson_month) AS share FROM g
