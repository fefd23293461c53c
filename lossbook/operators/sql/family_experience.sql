-- uses: request_postings
SELECT set_id, grpuid, grpnum, listed.grpnum IS NOT NULL AS requested, count(*) AS row_count,
       sum(earnedprem)::DECIMAL(28, 2) AS earnedprem, sum(incclaims)::DECIMAL(28, 2) AS incclaims
FROM request_postings LEFT JOIN requested_numbers AS listed USING (set_id, grpnum)
GROUP BY ALL
