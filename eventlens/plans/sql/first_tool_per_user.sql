-- Each onboarded user's first non-NULL tool within six days of first onboarding.
WITH s AS (
    SELECT user_id, min(occurred_at) AS anchor_at, min(epoch_us(occurred_at)) AS s
    FROM tracked_events WHERE event = 'Finish onboarding' GROUP BY 1
),
ft AS (
    SELECT s.user_id, s.anchor_at, e.occurred_at, e.tool_id,
           row_number() OVER (PARTITION BY s.user_id ORDER BY epoch_us(e.occurred_at), e.tool_id) AS rn
    FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE e.event = 'Used AI Tool' AND e.tool_id IS NOT NULL
      AND epoch_us(e.occurred_at) BETWEEN s.s AND s.s + 6 * 86400000000
)
SELECT user_id, anchor_at, occurred_at AS first_tool_at, tool_id AS first_tool_id FROM ft WHERE rn = 1
