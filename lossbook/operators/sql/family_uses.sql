-- Every use, once for each control row that puts its group into a family.
SELECT grpuid, uses.* REPLACE (coalesce(uses.utilization, 0) AS utilization)
FROM utilization AS uses JOIN group_control USING (grpnum)
WHERE grpuid IS NOT NULL
