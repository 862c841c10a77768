-- Distinct active users and rows per UTC Monday-based week.
SELECT CAST(date_trunc('week', CAST(occurred_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start,
       count(DISTINCT user_id)::BIGINT AS active_users, count(*)::BIGINT AS events
FROM tracked_events GROUP BY 1
