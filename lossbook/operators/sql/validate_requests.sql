-- uses: accepted_requests
SELECT set_id, reject_reason, report_type, run_separate,
       report_type IN ('B', 'E') AS wants_experience, report_type IN ('B', 'U') AS wants_utilization,
       number_count, fromdate, thrudate
FROM request_rejections LEFT JOIN accepted_requests USING (set_id)
