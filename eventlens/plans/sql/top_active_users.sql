-- The 100 users with most rows, with active days and the most rows in one second.
WITH per_second AS (SELECT user_id, occurred_at, count(*) AS n FROM tracked_events GROUP BY 1, 2)
SELECT user_id, sum(n)::BIGINT AS events, count(DISTINCT CAST(occurred_at AT TIME ZONE 'UTC' AS DATE))::BIGINT AS active_days,
       max(n)::BIGINT AS max_events_one_second
FROM per_second GROUP BY 1 ORDER BY events DESC, user_id LIMIT 100
