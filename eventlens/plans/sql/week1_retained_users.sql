-- Per onboarded user: returned 7 to 13 days after first onboarding, first return, rows in the window.
WITH s AS (
    SELECT user_id, min(occurred_at) AS anchor_at, min(epoch_us(occurred_at)) AS s
    FROM tracked_events WHERE event = 'Finish onboarding' GROUP BY 1
),
w AS (
    SELECT s.user_id, min(e.occurred_at) AS first_return_at, count(*) AS n
    FROM s JOIN tracked_events e ON e.user_id = s.user_id
    WHERE epoch_us(e.occurred_at) BETWEEN s.s + 7 * 86400000000 AND s.s + 13 * 86400000000 GROUP BY 1
)
SELECT s.user_id, s.anchor_at, w.user_id IS NOT NULL AS retained, w.first_return_at,
       coalesce(w.n, 0)::BIGINT AS events_in_window
FROM s LEFT JOIN w USING (user_id)
