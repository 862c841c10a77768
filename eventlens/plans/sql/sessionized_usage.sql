-- Sessions per user, ended by more than 30 minutes without an event.
WITH marked AS (
  SELECT user_id, occurred_at,
         coalesce(epoch(occurred_at) - epoch(lag(occurred_at) OVER (PARTITION BY user_id ORDER BY occurred_at)) > 1800, TRUE) AS starts
  FROM tracked_events
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY occurred_at RANGE UNBOUNDED PRECEDING) AS session
  FROM marked
)
SELECT user_id, min(occurred_at) AS session_start, max(occurred_at) AS session_end,
       (epoch(max(occurred_at)) - epoch(min(occurred_at)))::BIGINT AS duration_seconds, count(*)::BIGINT AS events
FROM numbered GROUP BY user_id, session
