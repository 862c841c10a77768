-- Raw lines occurring in two or more rows, with copies and distinct files.
SELECT raw, count(*)::BIGINT AS copies, count(DISTINCT file_name)::BIGINT AS files
FROM event_lines GROUP BY raw HAVING count(*) >= 2
