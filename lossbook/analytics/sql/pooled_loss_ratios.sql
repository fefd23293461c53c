-- uses: family_postings
SELECT grpuid, lob, earnedprem, incclaims, incclaims::DOUBLE / nullif(earnedprem, 0)::DOUBLE AS loss_ratio,
       pooled_claims, earnedprem * rate AS pooling_charge,
       (incclaims - pooled_claims + pooling_charge) / nullif(earnedprem, 0) AS pooled_ratio
FROM (
    SELECT grpuid, lob, sum(earnedprem)::DECIMAL(28, 2) AS earnedprem, sum(incclaims)::DECIMAL(28, 2) AS incclaims,
           sum(greatest(p.incclaims - 25000, 0))::DECIMAL(28, 2) AS pooled_claims
    FROM family_postings AS p
    WHERE expyr BETWEEN 2023 AND 2025
    GROUP BY ALL
)
JOIN (
    SELECT lob, if(sum(earnedprem) > 0, sum(greatest(incclaims - 25000, 0))::DOUBLE / sum(earnedprem), 0) AS rate
    FROM experience
    WHERE expyr BETWEEN 2023 AND 2025
    GROUP BY lob
) USING (lob)
