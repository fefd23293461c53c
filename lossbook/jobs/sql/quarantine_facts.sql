SELECT source_table,
       CASE WHEN grpnum IS NULL THEN 'no_number'
            WHEN known.grpnum IS NULL THEN 'unlisted'
            WHEN lob IS NULL OR lobdesc IS NULL THEN 'no_line'
            WHEN source_table = 'experience' AND expyr IS NULL THEN 'no_year'
            WHEN source_table = 'utilization' AND benefitdescription IS NULL THEN 'no_benefit'
            ELSE 'usable'
       END AS verdict,
       count(*) AS row_count,
       coalesce(sum(earnedprem), 0)::DECIMAL(28, 2) AS earnedprem,
       coalesce(sum(incclaims), 0)::DECIMAL(28, 2) AS incclaims,
       coalesce(sum(utilization), 0)::BIGINT AS utilization
FROM (
    SELECT 'experience' AS source_table, * FROM experience
    UNION ALL BY NAME
    SELECT 'utilization' AS source_table, * FROM utilization
)
LEFT JOIN (SELECT DISTINCT grpnum FROM group_control WHERE grpuid IS NOT NULL) AS known USING (grpnum)
GROUP BY ALL
