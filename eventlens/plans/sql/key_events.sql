-- The keyed intermediate events: one row per tracked event with its two surrogate keys.
SELECT md5(coalesce(event, '_dbt_utils_surrogate_key_null_')) AS event_id,
       md5(md5(coalesce(event, '_dbt_utils_surrogate_key_null_')) || '-' || coalesce(user_id, '_dbt_utils_surrogate_key_null_')) AS unique_id,
       event AS event_description, user_id, user_email, occurred_at, tool_id
FROM tracked_events
