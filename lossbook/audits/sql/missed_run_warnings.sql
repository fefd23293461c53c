-- uses: last_run_warning, resolve_families
WITH touches AS (
    SELECT DISTINCT log_row, runts, grpuid
    FROM (
        SELECT log_row, runts, trim(unnest(string_split(grplist, ',')), ' ') AS grpnum
        FROM (SELECT *, row_number() OVER () AS log_row FROM utilization_log)
    )
    JOIN group_control USING (grpnum)
)
SELECT set_id, grpuid, count(*) AS run_count, max(runts) AS last_runts
FROM accepted_requests JOIN resolve_families USING (set_id) JOIN touches USING (grpuid)
WHERE report_type IN ('B', 'U') AND runts >= clock - INTERVAL 183 DAY
  AND set_id NOT IN (SELECT set_id FROM last_run_warning)
GROUP BY ALL
