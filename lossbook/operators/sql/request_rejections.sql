-- uses: request_periods
SELECT set_id,
       CASE WHEN grpnums IS NULL THEN 'missing_grpnums'
            WHEN upper(report_type) NOT IN ('B', 'E', 'U') THEN 'bad_report_type'
            WHEN set_id NOT IN (SELECT set_id FROM request_periods WHERE year(fromdate) >= 1) THEN 'bad_date'
       END AS reject_reason
FROM batch
