SELECT ['lob_year', 'lob', 'year', 'total'][grouping(lob, expyr) + 1] AS grain, lob, expyr,
       coalesce(sum(e.earnedprem), 0)::DECIMAL(28, 2) AS earnedprem,
       coalesce(sum(e.incclaims), 0)::DECIMAL(28, 2) AS incclaims,
       coalesce(sum(e.incclaims), 0)::DOUBLE / nullif(sum(e.earnedprem), 0)::DOUBLE AS loss_ratio,
       count(DISTINCT grpnum) AS group_count
FROM experience AS e
WHERE lob IS NOT NULL AND expyr IS NOT NULL
GROUP BY CUBE (lob, expyr)
