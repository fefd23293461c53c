-- uses: legacy_batch as batch, request_postings
SELECT config_id, shown_id AS set_id, grpnum, lobdesc, incurreddate,
       sum(p.earnedprem)::DECIMAL(28, 2) AS earnedprem, sum(p.incclaims)::DECIMAL(28, 2) AS incclaims,
       coalesce(sum(p.inforcecerts), 0)::BIGINT AS inforcecerts,
       sum(p.incclaims)::DOUBLE / nullif(sum(p.earnedprem), 0)::DOUBLE AS loss_ratio
FROM request_postings AS p JOIN accepted_requests USING (set_id)
WHERE run_separate AND lobdesc IS NOT NULL AND incurreddate IS NOT NULL
GROUP BY ALL
