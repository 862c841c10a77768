-- Per tool, first-time users who created a lesson within 15 days after that first use.
WITH f AS (
    SELECT user_id, tool_id, min(epoch_us(occurred_at)) AS f FROM tracked_events
    WHERE event = 'Used AI Tool' AND tool_id IS NOT NULL GROUP BY 1, 2
),
c AS (
    SELECT DISTINCT f.user_id, f.tool_id FROM f JOIN tracked_events e ON e.user_id = f.user_id
    WHERE e.event = 'Create Lesson' AND epoch_us(e.occurred_at) > f.f AND epoch_us(e.occurred_at) <= f.f + 15 * 86400000000
)
SELECT f.tool_id, count(*)::BIGINT AS users, count(c.user_id)::BIGINT AS converted,
       round_even(count(c.user_id) / count(*), 3) AS conversion_rate
FROM f LEFT JOIN c ON c.user_id = f.user_id AND c.tool_id = f.tool_id GROUP BY 1
