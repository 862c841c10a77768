-- Week-1 retention of recent signups grouped by their first non-NULL tool in days 0 to 6.
WITH m AS (
    SELECT epoch_us(date_trunc('month', max(occurred_at) AT TIME ZONE 'UTC') - INTERVAL 6 MONTH) AS start FROM tracked_events
),
s AS (
    SELECT user_id, min(epoch_us(occurred_at)) AS s FROM tracked_events, m
    WHERE event = 'Finish onboarding' AND epoch_us(occurred_at) >= m.start GROUP BY 1
),
ft AS (
    SELECT s.user_id, e.tool_id,
           row_number() OVER (PARTITION BY s.user_id ORDER BY epoch_us(e.occurred_at), e.tool_id) AS rn
    FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE e.event = 'Used AI Tool' AND e.tool_id IS NOT NULL
      AND epoch_us(e.occurred_at) BETWEEN s.s AND s.s + 6 * 86400000000
),
r AS (
    SELECT DISTINCT s.user_id FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE epoch_us(e.occurred_at) BETWEEN s.s + 7 * 86400000000 AND s.s + 13 * 86400000000
)
SELECT ft.tool_id, count(*)::BIGINT AS users, count(r.user_id)::BIGINT AS retained_users,
       round_even(count(r.user_id) / count(*), 3) AS retention_rate
FROM ft LEFT JOIN r USING (user_id) WHERE ft.rn = 1 GROUP BY 1
