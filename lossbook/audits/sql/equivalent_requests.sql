-- uses: accepted_requests, resolve_families
SELECT set_id, coalesce(len(families), 0) AS family_count,
       min(set_id) OVER alike AS first_set_id, count(*) OVER alike AS equivalent_count
FROM accepted_requests
LEFT JOIN (SELECT set_id, list(grpuid ORDER BY grpuid) AS families FROM resolve_families GROUP BY set_id) USING (set_id)
WINDOW alike AS (PARTITION BY families, report_type, if(report_type = 'U', NULL, [year(fromdate), year(thrudate)]))
