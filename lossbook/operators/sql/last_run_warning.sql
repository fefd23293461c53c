-- uses: accepted_requests, requested_numbers
SELECT set_id, runts, username,
       'Report run on ' || strftime(runts, '%Y-%m-%dT%H:%M:%S.%f000') || ' by ' || coalesce(username, 'None') AS warning
FROM accepted_requests JOIN requested_numbers USING (set_id) JOIN utilization_log ON grplist = grpnum
WHERE report_type IN ('B', 'U') AND runts >= clock - INTERVAL 183 DAY
QUALIFY row_number() OVER (PARTITION BY set_id ORDER BY runts DESC, username NULLS LAST) = 1
