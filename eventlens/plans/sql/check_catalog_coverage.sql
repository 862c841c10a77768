-- Catalog names never tracked, or tracked before their documented start.
WITH s AS (
    SELECT c.event_name, count(e.event) AS rows, min(e.occurred_at) AS first_seen,
           count(*) FILTER (WHERE CAST(e.occurred_at AT TIME ZONE 'UTC' AS DATE) < c.tracked_since) AS early_rows
    FROM event_catalog c LEFT JOIN tracked_events e ON e.event = c.event_name GROUP BY 1
)
SELECT event_name, rows::BIGINT AS rows, first_seen, early_rows::BIGINT AS early_rows,
       CASE WHEN rows = 0 THEN 'never_seen' WHEN early_rows > 0 THEN 'early' ELSE 'ok' END AS status
FROM s
