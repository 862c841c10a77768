-- Membership of users in weekly onboarding cohorts with the per-user week-1 retention flag.
WITH s AS (
    SELECT user_id, occurred_at, epoch_us(occurred_at) AS s,
           CAST(date_trunc('week', CAST(occurred_at AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS wk
    FROM tracked_events WHERE event = 'Finish onboarding'
),
r AS (
    SELECT DISTINCT s.user_id FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE epoch_us(e.occurred_at) BETWEEN s.s + 7 * 86400000000 AND s.s + 13 * 86400000000
)
SELECT s.user_id, s.wk AS cohort_week_start, min(s.occurred_at) AS first_signup_in_week,
       bool_or(r.user_id IS NOT NULL) AS retained
FROM s LEFT JOIN r USING (user_id) GROUP BY 1, 2
