-- unique_id values of the keyed events that occur in more than one row.
WITH k AS (
    SELECT md5(md5(coalesce(event, '_dbt_utils_surrogate_key_null_')) || '-' || coalesce(user_id, '_dbt_utils_surrogate_key_null_')) AS value
    FROM tracked_events
)
SELECT value, count(*)::BIGINT AS n_records FROM k GROUP BY 1 HAVING count(*) > 1
