-- uses: request_rejections
SELECT batch.* EXCLUDE (report_type, run_separate, fromdate, thrudate),
       upper(coalesce(report_type, 'B')) AS report_type, coalesce(run_separate, false) AS run_separate,
       list_count(grpnums)::INT AS number_count, periods.fromdate, periods.thrudate
FROM batch JOIN request_periods AS periods USING (set_id) JOIN request_rejections USING (set_id)
WHERE reject_reason IS NULL
