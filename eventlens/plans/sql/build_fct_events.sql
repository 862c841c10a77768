-- The event fact table: one row per tracked event.
SELECT md5(md5(coalesce(event, '_dbt_utils_surrogate_key_null_')) || '-' || coalesce(user_id, '_dbt_utils_surrogate_key_null_')) AS unique_id,
       md5(coalesce(event, '_dbt_utils_surrogate_key_null_')) AS event_id, user_id, tool_id, occurred_at
FROM tracked_events
