-- uses: report_index, request_uses
SELECT report_id, u.*
FROM report_index AS report JOIN request_uses AS u USING (set_id)
WHERE (report_id = -1 OR u.grpuid = report.grpuid)
  AND lob IS NOT NULL AND lobdesc IS NOT NULL AND benefitdescription IS NOT NULL
