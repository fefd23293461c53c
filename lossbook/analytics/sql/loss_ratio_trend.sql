-- uses: family_postings
WITH years AS (
    SELECT grpuid, lob, expyr, sum(earnedprem)::DECIMAL(28, 2) AS earnedprem, sum(incclaims)::DECIMAL(28, 2) AS incclaims
    FROM family_postings
    WHERE lob IS NOT NULL AND expyr IS NOT NULL
    GROUP BY ALL
)
SELECT this.*, this.incclaims::DOUBLE / nullif(this.earnedprem, 0)::DOUBLE AS loss_ratio,
       max(past.incclaims::DOUBLE / nullif(past.earnedprem, 0)::DOUBLE)
           FILTER (past.expyr = this.expyr::BIGINT - 1) AS prior_ratio,
       sum(past.incclaims)::DOUBLE / nullif(sum(past.earnedprem), 0)::DOUBLE AS three_year_ratio
FROM years AS this JOIN years AS past USING (grpuid, lob)
WHERE past.expyr BETWEEN this.expyr::BIGINT - 2 AND this.expyr
GROUP BY ALL
