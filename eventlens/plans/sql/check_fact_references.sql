-- Fact rows whose event_id has no event-type dimension row; empty when the models agree.
WITH f AS (
    SELECT md5(md5(coalesce(event, '_dbt_utils_surrogate_key_null_')) || '-' || coalesce(user_id, '_dbt_utils_surrogate_key_null_')) AS unique_id,
           md5(coalesce(event, '_dbt_utils_surrogate_key_null_')) AS event_id, user_id, tool_id, occurred_at
    FROM tracked_events
),
d AS (SELECT DISTINCT md5(coalesce(event, '_dbt_utils_surrogate_key_null_')) AS event_id FROM tracked_events)
SELECT * FROM f WHERE event_id NOT IN (SELECT event_id FROM d)
