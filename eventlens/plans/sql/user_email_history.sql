-- Emails per user with the times they were valid.
WITH seen AS (
  SELECT user_id, occurred_at, lower(trim(user_email, E' \t\r\n')) AS email FROM tracked_events
), moments AS (
  SELECT user_id, occurred_at, max(email) AS email FROM seen WHERE email <> '' GROUP BY 1, 2
), marked AS (
  SELECT *, lag(email) OVER (PARTITION BY user_id ORDER BY occurred_at) AS email_before FROM moments
)
SELECT user_id, email, occurred_at AS valid_from,
       lead(occurred_at) OVER (PARTITION BY user_id ORDER BY occurred_at) AS valid_to
FROM marked WHERE email_before IS DISTINCT FROM email
