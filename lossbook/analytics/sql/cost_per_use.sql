-- uses: family_postings, family_uses
SELECT grpuid, lob, coalesce(claims, 0)::DECIMAL(28, 2) AS incclaims, coalesce(uses, 0)::BIGINT AS utilization,
       coalesce(members, 0)::DOUBLE / 4 AS member_years,
       CASE WHEN member_years > 0 THEN 1000 * coalesce(uses, 0) / member_years END AS uses_per_thousand,
       CASE WHEN uses > 0 THEN coalesce(claims, 0)::DOUBLE / uses END AS cost_per_use
FROM (SELECT grpuid, lob, sum(incclaims) AS claims, sum(inforcecerts) AS members FROM family_postings GROUP BY ALL)
FULL JOIN (SELECT grpuid, lob, sum(utilization) AS uses FROM family_uses GROUP BY ALL) USING (grpuid, lob)
WHERE lob IS NOT NULL
