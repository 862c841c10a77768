-- Weekly uses, distinct users and busiest user's share per tool.
WITH u AS (
    SELECT CAST(date_trunc('week', CAST(occurred_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start, tool_id, user_id, count(*) AS n
    FROM tracked_events WHERE event = 'Used AI Tool' GROUP BY 1, 2, 3
)
SELECT week_start, tool_id, sum(n)::BIGINT AS uses, count(*)::BIGINT AS users, max(n) / sum(n) AS top_user_share
FROM u GROUP BY 1, 2
