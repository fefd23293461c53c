WITH RECURSIVE links AS (
    SELECT DISTINCT a.grpuid AS near, b.grpuid AS far
    FROM group_control AS a JOIN group_control AS b USING (grpnum)
    WHERE a.grpuid != b.grpuid
), reach AS (
    SELECT grpuid, grpuid AS near FROM group_control WHERE grpuid IS NOT NULL
    UNION
    SELECT grpuid, far FROM reach JOIN links USING (near)
), clusters AS (
    SELECT grpuid, min(near) AS cluster_id FROM reach GROUP BY grpuid
)
SELECT grpuid, cluster_id, family_count, number_count
FROM clusters
JOIN (
    SELECT cluster_id, count(DISTINCT grpuid) AS family_count, count(DISTINCT grpnum) AS number_count
    FROM clusters JOIN group_control USING (grpuid)
    GROUP BY cluster_id
) USING (cluster_id)
