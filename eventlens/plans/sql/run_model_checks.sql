-- The eight declared checks on the models built from the tracked events.
WITH k AS (
    SELECT md5(coalesce(event, '_dbt_utils_surrogate_key_null_')) AS event_id,
           md5(md5(coalesce(event, '_dbt_utils_surrogate_key_null_')) || '-' || coalesce(user_id, '_dbt_utils_surrogate_key_null_')) AS unique_id,
           event, user_id, user_email
    FROM tracked_events
),
de AS (SELECT DISTINCT event_id, event FROM k),
du AS (SELECT DISTINCT user_id, user_email FROM k)
SELECT 'stg_events' AS model, 'event' AS column_name, 'not_null' AS check_name, (SELECT count(*) FROM tracked_events WHERE event IS NULL)::BIGINT AS failures
UNION ALL SELECT 'stg_events', 'occurred_at', 'not_null', (SELECT count(*) FROM tracked_events WHERE occurred_at IS NULL)::BIGINT
UNION ALL SELECT 'stg_events', 'user_id', 'not_null', (SELECT count(*) FROM tracked_events WHERE user_id IS NULL)::BIGINT
UNION ALL SELECT 'int_events', 'event_id', 'not_null', (SELECT count(*) FROM k WHERE event_id IS NULL)::BIGINT
UNION ALL SELECT 'int_events', 'unique_id', 'not_null', (SELECT count(*) FROM k WHERE unique_id IS NULL)::BIGINT
UNION ALL SELECT 'int_events', 'unique_id', 'unique', (SELECT count(*) FROM (SELECT unique_id FROM k WHERE unique_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'dim_events', 'event_id', 'unique', (SELECT count(*) FROM (SELECT event_id FROM de WHERE event_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT
UNION ALL SELECT 'dim_users', 'user_id', 'unique', (SELECT count(*) FROM (SELECT user_id FROM du WHERE user_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1))::BIGINT
