-- Event texts that match no catalog name exactly.
SELECT event, count(*)::BIGINT AS rows, count(DISTINCT user_id)::BIGINT AS users,
       min(occurred_at) AS first_seen, max(occurred_at) AS last_seen
FROM tracked_events WHERE event NOT IN (SELECT event_name FROM event_catalog) GROUP BY 1
