-- Weekly cohort retention matrix over weeks 0 to 12 after first onboarding.
WITH s AS (
    SELECT user_id, min(epoch_us(occurred_at)) AS s,
           CAST(date_trunc('week', CAST(min(occurred_at) AT TIME ZONE 'UTC' AS DATE)) AS DATE) AS wk
    FROM tracked_events WHERE event = 'Finish onboarding' GROUP BY 1
),
act AS (
    SELECT DISTINCT s.user_id, s.wk, CAST(floor((epoch_us(e.occurred_at) - s.s) / (7 * 86400000000)) AS INTEGER) AS k
    FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE epoch_us(e.occurred_at) >= s.s AND epoch_us(e.occurred_at) < s.s + 13 * 7 * 86400000000
),
sizes AS (SELECT wk, count(*) AS n FROM s GROUP BY 1),
grid AS (SELECT wk, n, k FROM sizes, range(0, 13) t(k)),
cnt AS (SELECT wk, k, count(*) AS a FROM act GROUP BY 1, 2)
SELECT grid.wk AS cohort_week_start, CAST(grid.k AS INTEGER) AS week_offset, grid.n::BIGINT AS cohort_users,
       coalesce(cnt.a, 0)::BIGINT AS active_users, round_even(coalesce(cnt.a, 0) / grid.n, 3) AS active_rate
FROM grid LEFT JOIN cnt ON cnt.wk = grid.wk AND cnt.k = grid.k
