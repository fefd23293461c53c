-- uses: request_uses
SELECT set_id, grpuid, grpnum, listed.grpnum IS NOT NULL AS requested, count(*) AS row_count,
       sum(utilization)::BIGINT AS utilization, count(DISTINCT benefitdescription) AS benefit_count
FROM request_uses LEFT JOIN requested_numbers AS listed USING (set_id, grpnum)
GROUP BY ALL
