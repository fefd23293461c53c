-- uses: experience_summary
SELECT *, if(expected_claims < 0.01, NULL, incclaims::DOUBLE / expected_claims) AS actual_to_expected
FROM (
    SELECT set_id, lob, sum(s.earnedprem)::DECIMAL(28, 2) AS earnedprem, sum(s.incclaims)::DECIMAL(28, 2) AS incclaims,
           sum(s.earnedprem::DOUBLE * book_ratio) AS expected_claims
    FROM experience_summary AS s
    JOIN (
        SELECT lob, expyr,
               if(sum(earnedprem) > 0, coalesce(sum(incclaims), 0)::DOUBLE / sum(earnedprem)::DOUBLE, 0) AS book_ratio
        FROM experience
        GROUP BY ALL
    ) USING (lob, expyr)
    GROUP BY ALL
)
