-- The requests with their clock, and the number that names and log ids show for each.
SELECT *, set_id AS shown_id, TIMESTAMP '2025-08-15 09:30:00' AS clock FROM report_requests
