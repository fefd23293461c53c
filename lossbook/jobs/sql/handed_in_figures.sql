-- uses: read_report_inputs
SELECT input_id, row_number() OVER (PARTITION BY input_id ORDER BY lob, expyr, lobdesc, r.pos) AS pos,
       lob, lobdesc, expyr, coalesce(r.earnedprem, 0) AS earnedprem, coalesce(r.incclaims, 0) AS incclaims,
       coalesce(r.incclaims, 0)::DOUBLE / nullif(r.earnedprem, 0)::DOUBLE AS loss_ratio
FROM read_report_inputs AS r
WHERE section = 'experience' AND lob IS NOT NULL AND lobdesc IS NOT NULL AND expyr IS NOT NULL
