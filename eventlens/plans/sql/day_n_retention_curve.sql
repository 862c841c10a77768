-- Day-N retention for n = 1..30 after first onboarding, over users old enough for day n.
WITH s AS (SELECT user_id, min(epoch_us(occurred_at)) AS s FROM tracked_events WHERE event = 'Finish onboarding' GROUP BY 1),
lt AS (SELECT max(epoch_us(occurred_at)) AS latest FROM tracked_events),
act AS (
    SELECT DISTINCT s.user_id, CAST(floor((epoch_us(e.occurred_at) - s.s) / 86400000000) AS INTEGER) AS n
    FROM s JOIN tracked_events e ON e.user_id = s.user_id WHERE epoch_us(e.occurred_at) >= s.s
),
elig AS (SELECT s.user_id, d.n FROM s, lt, range(1, 31) d(n) WHERE s.s + (d.n + 1) * 86400000000 <= lt.latest),
days AS (SELECT n FROM range(1, 31) d(n)),
cnt AS (
    SELECT elig.n, count(*) AS eligible_users, count(act.user_id) AS active_users
    FROM elig LEFT JOIN act ON act.user_id = elig.user_id AND act.n = elig.n GROUP BY 1
)
SELECT CAST(days.n AS INTEGER) AS day_n, coalesce(eligible_users, 0)::BIGINT AS eligible_users,
       coalesce(active_users, 0)::BIGINT AS active_users,
       CASE WHEN coalesce(eligible_users, 0) > 0 THEN active_users / eligible_users END AS rate
FROM days LEFT JOIN cnt USING (n)
