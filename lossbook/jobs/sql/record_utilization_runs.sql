-- uses: report_statuses
SELECT grplist, runts, username FROM utilization_log
UNION ALL
SELECT DISTINCT grpnum, clock, 'batch'
FROM accepted_requests JOIN report_statuses USING (set_id) JOIN requested_numbers USING (set_id)
WHERE status = 'Success' AND report_type IN ('B', 'U')
  AND NOT EXISTS (SELECT * FROM utilization_log WHERE grplist = grpnum AND runts = clock AND username = 'batch')
