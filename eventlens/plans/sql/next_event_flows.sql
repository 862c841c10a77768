-- What follows each event within 30 minutes; NULL where the user left.
WITH moments AS (SELECT DISTINCT user_id, occurred_at, event FROM tracked_events),
followed AS (
  SELECT user_id, event, occurred_at, lead(event) OVER w AS next_name, lead(occurred_at) OVER w AS next_at
  FROM moments WINDOW w AS (PARTITION BY user_id ORDER BY occurred_at, event)
), judged AS (
  SELECT user_id, event, CASE WHEN epoch(next_at) - epoch(occurred_at) <= 1800 THEN next_name END AS next_event
  FROM followed
)
SELECT event, next_event, count(*)::BIGINT AS transitions, count(DISTINCT user_id)::BIGINT AS users,
       count(*) / sum(count(*)) OVER (PARTITION BY event) AS share
FROM judged GROUP BY event, next_event
