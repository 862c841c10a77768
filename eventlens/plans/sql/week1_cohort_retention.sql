-- Week-1 retention per weekly onboarding cohort, every onboarding counting as a signup.
WITH s AS (
    SELECT DISTINCT user_id, epoch_us(occurred_at) AS s,
           CAST(date_trunc('week', CAST(occurred_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS wk
    FROM tracked_events WHERE event = 'Finish onboarding'
),
r AS (
    SELECT DISTINCT s.user_id FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE epoch_us(e.occurred_at) BETWEEN s.s + 7 * 86400000000 AND s.s + 13 * 86400000000
),
c AS (SELECT DISTINCT user_id, wk FROM s)
SELECT c.wk AS cohort_week_start, count(*)::BIGINT AS total_users,
       count(r.user_id)::BIGINT AS retained_users,
       round_even(count(r.user_id) / count(*), 3) AS retention_rate
FROM c LEFT JOIN r USING (user_id) GROUP BY c.wk ORDER BY 1
