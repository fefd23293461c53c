-- uses: group_years
SELECT lob, expyr, count(premium) AS groups_in_force, count(*) FILTER (prior IS NULL AND expyr > 2018) AS new_groups,
       count(*) FILTER (premium IS NULL) AS lapsed_groups,
       coalesce(sum(prior) FILTER (premium IS NULL), 0)::DECIMAL(28, 2) AS lapsed_premium,
       1 - lapsed_premium::DOUBLE / sum(prior) AS premium_persistency
FROM (
    SELECT grpnum, lob, expyr, earnedprem AS premium FROM group_years WHERE premium > 0 AND expyr BETWEEN 2018 AND 2025
)
FULL JOIN (
    SELECT grpnum, lob, y.expyr + 1 AS expyr, earnedprem AS prior
    FROM group_years AS y
    WHERE earnedprem > 0 AND y.expyr BETWEEN 2018 AND 2024
) USING (grpnum, lob, expyr)
GROUP BY lob, expyr
