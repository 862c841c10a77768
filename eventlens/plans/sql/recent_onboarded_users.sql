-- Users with an onboarding since six months before the start of the latest month.
WITH m AS (
    SELECT epoch_us(date_trunc('month', max(occurred_at) AT TIME ZONE 'UTC') - INTERVAL 6 MONTH) AS start FROM tracked_events
)
SELECT user_id, min(occurred_at) FILTER (WHERE epoch_us(occurred_at) >= m.start) AS anchor_at,
       bool_or(epoch_us(occurred_at) < m.start) AS onboarded_before_start
FROM tracked_events, m WHERE event = 'Finish onboarding'
GROUP BY user_id, m.start HAVING count(*) FILTER (WHERE epoch_us(occurred_at) >= m.start) > 0
