-- Rows and distinct users per UTC day and event name.
SELECT CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day, event, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS users
FROM tracked_events GROUP BY 1, 2
