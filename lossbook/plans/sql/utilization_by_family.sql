-- uses: report_uses
SELECT set_id, report_id, lob, lobdesc, benefitdescription, sum(utilization)::BIGINT AS utilization
FROM report_uses
GROUP BY ALL
