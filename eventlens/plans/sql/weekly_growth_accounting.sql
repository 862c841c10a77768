-- Active users of each week by their earlier weeks, and users lost since the week before.
WITH weeks AS (
  SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(occurred_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS week_start
  FROM tracked_events
), first_weeks AS (SELECT user_id, min(week_start) AS first_week FROM weeks GROUP BY 1),
active AS (
  SELECT w.week_start, count(*) AS active_users, count(*) FILTER (w.week_start = f.first_week) AS new_users,
         count(p.user_id) AS retained_users
  FROM weeks w JOIN first_weeks f USING (user_id)
  LEFT JOIN weeks p ON p.user_id = w.user_id AND p.week_start = w.week_start - 7
  GROUP BY 1
)
SELECT a.week_start, a.active_users, a.new_users, a.retained_users,
       a.active_users - a.new_users - a.retained_users AS returning_users,
       coalesce(b.active_users, 0) - a.retained_users AS lost_users
FROM active a LEFT JOIN active b ON b.week_start = a.week_start - 7
