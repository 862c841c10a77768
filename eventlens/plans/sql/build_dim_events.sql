-- The event-type dimension: one row per distinct event text with its key.
SELECT DISTINCT md5(coalesce(event, '_dbt_utils_surrogate_key_null_')) AS event_id, event AS event_description FROM tracked_events
