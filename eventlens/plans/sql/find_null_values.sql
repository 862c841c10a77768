-- NULL and empty-string rows per column of the tracked events.
SELECT 'event' AS column_name, count(*) FILTER (WHERE event IS NULL)::BIGINT AS null_rows, count(*) FILTER (WHERE event = '')::BIGINT AS empty_rows FROM tracked_events
UNION ALL SELECT 'occurred_at', count(*) FILTER (WHERE occurred_at IS NULL)::BIGINT, 0::BIGINT FROM tracked_events
UNION ALL SELECT 'user_id', count(*) FILTER (WHERE user_id IS NULL)::BIGINT, count(*) FILTER (WHERE user_id = '')::BIGINT FROM tracked_events
UNION ALL SELECT 'user_email', count(*) FILTER (WHERE user_email IS NULL)::BIGINT, count(*) FILTER (WHERE user_email = '')::BIGINT FROM tracked_events
UNION ALL SELECT 'tool_id', count(*) FILTER (WHERE tool_id IS NULL)::BIGINT, count(*) FILTER (WHERE tool_id = '')::BIGINT FROM tracked_events
