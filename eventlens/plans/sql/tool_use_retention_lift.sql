-- Week-1 retention of each tool's first-week users against the other onboarded users.
WITH s AS (SELECT user_id, min(epoch_us(occurred_at)) AS s FROM tracked_events WHERE event = 'Finish onboarding' GROUP BY 1),
r AS (
    SELECT DISTINCT s.user_id FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE epoch_us(e.occurred_at) BETWEEN s.s + 7 * 86400000000 AND s.s + 13 * 86400000000
),
u AS (
    SELECT DISTINCT s.user_id, e.tool_id FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE e.event = 'Used AI Tool' AND e.tool_id IS NOT NULL
      AND epoch_us(e.occurred_at) BETWEEN s.s AND s.s + 6 * 86400000000
),
tot AS (SELECT (SELECT count(*) FROM s) AS n, (SELECT count(*) FROM r) AS rr),
agg AS (SELECT tool_id, count(*) AS users, count(r.user_id) AS ret FROM u LEFT JOIN r USING (user_id) GROUP BY 1)
SELECT tool_id, users::BIGINT AS users, ret::BIGINT AS retained_users, (n - users)::BIGINT AS non_users,
       (rr - ret)::BIGINT AS non_users_retained,
       CASE WHEN n - users > 0 AND rr - ret > 0 THEN (ret / users) / ((rr - ret) / (n - users)) END AS lift
FROM agg, tot
