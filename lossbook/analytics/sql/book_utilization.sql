-- uses: family_uses
SELECT grpuid, lob, lobdesc, if(total < 5, 'Other', benefitdescription) AS benefit,
       sum(total)::BIGINT AS utilization, count(*) FILTER (total < 5) AS folded_benefits
FROM (
    SELECT grpuid, lob, lobdesc, benefitdescription, sum(utilization) AS total
    FROM family_uses
    WHERE lob IS NOT NULL AND lobdesc IS NOT NULL AND benefitdescription IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
