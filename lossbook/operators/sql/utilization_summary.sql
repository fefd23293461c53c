-- uses: request_uses
SELECT set_id, lob, lobdesc, benefitdescription, sum(utilization)::BIGINT AS utilization
FROM request_uses
WHERE lob IS NOT NULL AND lobdesc IS NOT NULL AND benefitdescription IS NOT NULL
GROUP BY ALL
