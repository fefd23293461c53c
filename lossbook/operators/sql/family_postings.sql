-- Every posting, once for each control row that puts its group into a family.
SELECT grpuid, experience.* REPLACE (coalesce(earnedprem, 0) AS earnedprem, coalesce(incclaims, 0) AS incclaims)
FROM experience JOIN group_control USING (grpnum)
WHERE grpuid IS NOT NULL
