-- Share of each weekly cohort that used each tool within its first seven days.
WITH s AS (
    SELECT user_id, min(epoch_us(occurred_at)) AS s,
           CAST(date_trunc('week', CAST(min(occurred_at) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS wk
    FROM tracked_events WHERE event = 'Finish onboarding' GROUP BY 1
),
sizes AS (SELECT wk, count(*) AS n FROM s GROUP BY 1),
u AS (
    SELECT DISTINCT s.user_id, s.wk, e.tool_id FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE e.event = 'Used AI Tool' AND e.tool_id IS NOT NULL
      AND epoch_us(e.occurred_at) BETWEEN s.s AND s.s + 6 * 86400000000
)
SELECT u.wk AS cohort_week_start, u.tool_id, count(*)::BIGINT AS adopters, sizes.n::BIGINT AS cohort_users,
       round_even(count(*) / sizes.n, 3) AS adoption_rate
FROM u JOIN sizes USING (wk) GROUP BY 1, 2, sizes.n
