-- uses: request_postings
SELECT set_id,
       sum(if(loadts <= submitted_ts, earnedprem, 0))::DECIMAL(28, 2) AS premium_then,
       sum(if(loadts <= submitted_ts, incclaims, 0))::DECIMAL(28, 2) AS claims_then,
       claims_then::DOUBLE / nullif(premium_then, 0)::DOUBLE AS ratio_then,
       sum(earnedprem)::DECIMAL(28, 2) AS premium_now, sum(incclaims)::DECIMAL(28, 2) AS claims_now,
       claims_now::DOUBLE / nullif(premium_now, 0)::DOUBLE AS ratio_now,
       count(*) FILTER (loadts > submitted_ts) AS later_rows
FROM request_postings JOIN batch USING (set_id)
WHERE lob IS NOT NULL AND lobdesc IS NOT NULL
GROUP BY set_id
