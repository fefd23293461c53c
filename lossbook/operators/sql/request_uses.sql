-- uses: accepted_requests, resolve_families, family_uses
SELECT set_id, family_uses.*
FROM accepted_requests JOIN resolve_families USING (set_id) JOIN family_uses USING (grpuid)
WHERE report_type IN ('B', 'U')
