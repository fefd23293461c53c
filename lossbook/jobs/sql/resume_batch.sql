-- uses: report_statuses
SELECT set_id, status, greatest(report_count, 1) AS log_rows, report_count AS documents FROM report_statuses
