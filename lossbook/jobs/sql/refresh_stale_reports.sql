-- uses: report_postings, report_uses
SELECT set_id, report_id, coalesce(postings, 0) AS new_experience_rows, coalesce(uses, 0) AS new_utilization_rows,
       postings IS NOT NULL OR uses IS NOT NULL AS reissued
FROM report_index
LEFT JOIN (
    SELECT set_id, report_id, count(*) AS postings FROM report_postings WHERE loadts >= '2025-08-08' GROUP BY ALL
) USING (set_id, report_id)
LEFT JOIN (
    SELECT set_id, report_id, count(*) AS uses FROM report_uses WHERE loadts >= '2025-08-08' GROUP BY ALL
) USING (set_id, report_id)
