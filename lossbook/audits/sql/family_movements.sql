WITH before AS (
    SELECT grpuid, grpnum, count(*) AS listings FROM prior_group_control WHERE grpuid IS NOT NULL GROUP BY ALL
), after AS (
    SELECT grpuid, grpnum, count(*) AS listings FROM group_control WHERE grpuid IS NOT NULL GROUP BY ALL
), moved AS (
    SELECT grpuid, grpnum, coalesce(before.listings, 0) AS old_listings, coalesce(after.listings, 0) AS new_listings
    FROM before FULL JOIN after USING (grpuid, grpnum)
    WHERE grpnum IS NOT NULL AND old_listings != new_listings
), placed AS (
    SELECT *, coalesce(CASE
        WHEN old_listings = 0 THEN (SELECT list(b.grpuid ORDER BY b.grpuid) FROM before AS b WHERE b.grpnum = moved.grpnum)
        WHEN new_listings = 0 THEN (SELECT list(a.grpuid ORDER BY a.grpuid) FROM after AS a WHERE a.grpnum = moved.grpnum)
    END, []) AS other_families
    FROM moved
)
SELECT grpuid, grpnum, old_listings, new_listings,
       CASE WHEN old_listings > 0 AND new_listings > 0 THEN 'relisted'
            WHEN len(other_families) > 0 THEN if(old_listings = 0, 'joined', 'left')
            ELSE if(old_listings = 0, 'new', 'closed')
       END AS movement,
       other_families,
       ((new_listings - old_listings) * coalesce(premium, 0))::DECIMAL(28, 2) AS premium_effect,
       ((new_listings - old_listings) * coalesce(claims, 0))::DECIMAL(28, 2) AS claims_effect
FROM placed LEFT JOIN (
    SELECT grpnum, sum(earnedprem) AS premium, sum(incclaims) AS claims
    FROM experience
    WHERE expyr BETWEEN 2023 AND 2025 AND lob IS NOT NULL AND lobdesc IS NOT NULL
    GROUP BY grpnum
) USING (grpnum)
