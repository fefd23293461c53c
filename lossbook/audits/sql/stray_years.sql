SELECT lob, expyr, count(*) AS row_count, count(DISTINCT grpnum) AS group_count,
       coalesce(sum(earnedprem), 0)::DECIMAL(28, 2) AS earnedprem,
       coalesce(sum(incclaims), 0)::DECIMAL(28, 2) AS incclaims
FROM experience
WHERE (expyr BETWEEN 2018 AND 2025) IS NOT TRUE
GROUP BY lob, expyr
