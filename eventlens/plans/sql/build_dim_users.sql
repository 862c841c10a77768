-- The user dimension: distinct (user_id, user_email) pairs.
SELECT DISTINCT user_id, user_email FROM tracked_events
