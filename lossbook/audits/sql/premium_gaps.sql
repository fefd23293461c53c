WITH quarters AS (
    SELECT grpnum, lob, date_trunc('quarter', incurreddate)::DATE AS start, sum(earnedprem) AS premium,
           sum(incclaims) AS claims
    FROM experience
    GROUP BY ALL
), neighbours AS (
    SELECT grpnum, lob, billed.start AS last_billed, billed.premium, min(later.start) AS next_billed
    FROM quarters AS billed JOIN quarters AS later USING (grpnum, lob)
    WHERE billed.premium > 0 AND later.premium > 0 AND later.start > billed.start
    GROUP BY ALL
)
SELECT grpnum, lob, (last_billed + INTERVAL 3 MONTH)::DATE AS first_quarter,
       (date_diff('quarter', last_billed, next_billed) - 1)::INT AS quarter_count,
       neighbours.premium::DECIMAL(28, 2) AS premium_before,
       coalesce(sum(claims) FILTER (start > last_billed AND start < next_billed), 0)::DECIMAL(28, 2) AS unbilled_claims
FROM neighbours JOIN quarters USING (grpnum, lob)
WHERE quarter_count > 0
GROUP BY ALL
