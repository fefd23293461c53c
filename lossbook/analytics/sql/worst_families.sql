-- uses: family_postings
SELECT lob, row_number() OVER (PARTITION BY lob ORDER BY loss_ratio DESC, grpuid)::INT AS pos,
       grpuid, earnedprem, incclaims, loss_ratio, worst_grpnum
FROM (
    SELECT lob, grpuid, sum(premium)::DECIMAL(28, 2) AS earnedprem, sum(claims)::DECIMAL(28, 2) AS incclaims,
           sum(claims)::DOUBLE / sum(premium)::DOUBLE AS loss_ratio,
           first(grpnum ORDER BY claims - premium DESC, grpnum) AS worst_grpnum
    FROM (
        SELECT lob, grpuid, grpnum, sum(earnedprem) AS premium, sum(incclaims) AS claims
        FROM family_postings
        WHERE expyr BETWEEN 2023 AND 2025 AND lob IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY lob, grpuid
    HAVING sum(premium) >= 10000
)
QUALIFY pos <= 20
