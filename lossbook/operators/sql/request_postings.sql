-- uses: accepted_requests, resolve_families, family_postings
SELECT set_id, family_postings.*
FROM accepted_requests JOIN resolve_families USING (set_id) JOIN family_postings USING (grpuid)
WHERE report_type IN ('B', 'E') AND expyr BETWEEN year(fromdate) AND year(thrudate)
