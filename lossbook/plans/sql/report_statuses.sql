-- uses: accepted_requests, group_roster
SELECT set_id,
       CASE WHEN reject_reason IS NOT NULL OR unnamed THEN 'Failure' ELSE 'Success' END AS status,
       coalesce(reject_reason, CASE WHEN unnamed THEN 'Could not run REPORTSET' ELSE '' END) AS reason,
       CASE WHEN reject_reason IS NOT NULL THEN 'Unknown Groups'
            WHEN status = 'Success' AND families = 1 THEN first_name
            ELSE coalesce(title, CASE WHEN number_count > 1 THEN 'Multiple Groups' ELSE 'Single Group' END)
       END AS title,
       CASE WHEN status = 'Failure' THEN 0 WHEN run_separate THEN 1 + coalesce(families, 0) ELSE 1 END AS report_count
FROM request_rejections
LEFT JOIN accepted_requests USING (set_id)
LEFT JOIN (
    SELECT set_id, count(DISTINCT grpuid) AS families, bool_or(prmgrpname IS NULL) AS unnamed,
           first(prmgrpname ORDER BY pos) AS first_name
    FROM group_roster
    GROUP BY set_id
) USING (set_id)
