-- uses: report_statuses
SELECT set_id, report_id, grpuid, reports.title, report_type, fromdate, thrudate
FROM (
    SELECT set_id, -1 AS report_id, NULL::BIGINT AS grpuid, title FROM report_statuses
    UNION ALL
    SELECT set_id, (row_number() OVER (PARTITION BY set_id ORDER BY grpuid) - 1)::INT, grpuid,
           first(prmgrpname ORDER BY pos)
    FROM group_roster
    GROUP BY set_id, grpuid
) AS reports
JOIN accepted_requests USING (set_id)
JOIN report_statuses USING (set_id)
WHERE status = 'Success' AND (report_id = -1 OR run_separate)
