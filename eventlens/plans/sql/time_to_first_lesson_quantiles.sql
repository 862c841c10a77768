-- Exact median and 90th percentile of seconds to first lesson per monthly onboarding cohort:
-- the q-quantile is the smallest value with at least q of the cohort's values at or below it.
WITH s AS (
    SELECT user_id, min(epoch_us(occurred_at)) AS s,
           CAST(date_trunc('month', min(occurred_at) AT TIME ZONE 'UTC') AS DATE) AS cohort_month
    FROM tracked_events WHERE event = 'Finish onboarding' GROUP BY 1
),
v AS (
    SELECT s.user_id, s.cohort_month, (min(epoch_us(e.occurred_at)) - s.s) // 1000000 AS secs
    FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE e.event = 'Create Lesson' AND epoch_us(e.occurred_at) > s.s GROUP BY 1, 2, s.s
),
ranked AS (
    SELECT cohort_month, secs, row_number() OVER (PARTITION BY cohort_month ORDER BY secs) AS rn,
           count(*) OVER (PARTITION BY cohort_month) AS n
    FROM v
)
SELECT cohort_month, max(n)::BIGINT AS converters,
       CAST(min(secs) FILTER (WHERE rn >= (n + 1) // 2) AS BIGINT) AS p50_seconds,
       CAST(min(secs) FILTER (WHERE rn >= (9 * n + 9) // 10) AS BIGINT) AS p90_seconds
FROM ranked GROUP BY 1
