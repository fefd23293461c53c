-- The run log without its links and keys: SQL can state neither a slug nor a rejected request's key.
-- uses: report_index, last_run_warning, experience_by_family, utilization_by_family
SELECT (shown_id::HUGEINT + 1) || '-' || (report_id + 1) AS id, set_id, report_id,
       if(report_id = -1, 'Group Numbers', 'Group UID') AS report_key_type,
       entries.title, clock AS run_ts, status, reason,
       if(status = 'Success', coalesce(warning, ''), '') AS warning,
       coalesce(earnedprem, 0)::DECIMAL(28, 2) AS earnedprem, coalesce(incclaims, 0)::DECIMAL(28, 2) AS incclaims,
       coalesce(utilization, 0)::BIGINT AS utilization
FROM (
    SELECT set_id, report_id, title, 'Success' AS status, '' AS reason FROM report_index
    UNION ALL
    SELECT set_id, -1, title, status, reason FROM report_statuses WHERE status = 'Failure'
) AS entries
JOIN batch USING (set_id)
LEFT JOIN last_run_warning USING (set_id)
LEFT JOIN (
    SELECT set_id, report_id, sum(earnedprem) AS earnedprem, sum(incclaims) AS incclaims
    FROM experience_by_family
    GROUP BY ALL
) USING (set_id, report_id)
LEFT JOIN (
    SELECT set_id, report_id, sum(utilization) AS utilization FROM utilization_by_family GROUP BY ALL
) USING (set_id, report_id)
