-- Users seen with two or more email values, NULL counting as one value.
WITH p AS (SELECT DISTINCT user_id, user_email FROM tracked_events)
SELECT user_id, count(*)::BIGINT AS email_values, count(user_email)::BIGINT AS non_null_emails
FROM p GROUP BY 1 HAVING count(*) >= 2
