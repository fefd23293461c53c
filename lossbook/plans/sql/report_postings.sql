-- uses: report_index, request_postings
SELECT report_id, p.*
FROM report_index AS report JOIN request_postings AS p USING (set_id)
WHERE (report_id = -1 OR p.grpuid = report.grpuid) AND lob IS NOT NULL AND lobdesc IS NOT NULL
