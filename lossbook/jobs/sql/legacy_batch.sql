-- The requests of all older files as one batch of experience reports.
-- uses: read_legacy_requests
SELECT request.* EXCLUDE (set_id), row_number() OVER (ORDER BY config_id, request.set_id) AS set_id,
       request.set_id AS shown_id, 'E' AS report_type, TIMESTAMP '2025-08-15 09:30:00' AS clock
FROM read_legacy_requests AS request
