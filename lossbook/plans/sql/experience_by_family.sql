-- uses: report_postings
SELECT set_id, report_id, lob, lobdesc, expyr,
       sum(p.earnedprem)::DECIMAL(28, 2) AS earnedprem, sum(p.incclaims)::DECIMAL(28, 2) AS incclaims,
       sum(p.incclaims)::DOUBLE / nullif(sum(p.earnedprem), 0)::DOUBLE AS loss_ratio,
       row_number() OVER (PARTITION BY set_id, report_id ORDER BY lob, expyr, lobdesc)::INT AS pos
FROM report_postings AS p
GROUP BY set_id, report_id, lob, lobdesc, expyr
