-- Every distinct lesson with the tool used last strictly before it.
WITH l AS (SELECT DISTINCT user_id, occurred_at AS lesson_at FROM tracked_events WHERE event = 'Create Lesson'),
ranked AS (
    SELECT l.user_id, l.lesson_at, e.occurred_at AS tool_at, e.tool_id,
           row_number() OVER (PARTITION BY l.user_id, l.lesson_at ORDER BY epoch_us(e.occurred_at) DESC, e.tool_id DESC NULLS LAST) AS rn
    FROM l LEFT JOIN tracked_events e
      ON e.user_id = l.user_id AND e.event = 'Used AI Tool' AND epoch_us(e.occurred_at) < epoch_us(l.lesson_at)
)
SELECT user_id, lesson_at, tool_at AS last_tool_at, tool_id AS last_tool_id, tool_at IS NOT NULL AS has_touch
FROM ranked WHERE rn = 1
