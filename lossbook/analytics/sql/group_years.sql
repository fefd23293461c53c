SELECT grpnum, lob, expyr, coalesce(sum(earnedprem), 0)::DECIMAL(28, 2) AS earnedprem,
       coalesce(sum(incclaims), 0)::DECIMAL(28, 2) AS incclaims
FROM experience
WHERE grpnum IS NOT NULL AND lob IS NOT NULL AND expyr IS NOT NULL
GROUP BY ALL
