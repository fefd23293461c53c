-- uses: utilization_by_family
WITH withheld AS (
    SELECT set_id, lob, lobdesc, benefitdescription,
           sum(if(report_id = -1, utilization, -utilization)) AS without_report
    FROM utilization_by_family JOIN accepted_requests USING (set_id)
    WHERE run_separate AND benefitdescription != 'Other'
    GROUP BY set_id, lob, lobdesc, benefitdescription
    HAVING (bool_or(report_id >= 0 AND utilization BETWEEN 1 AND 4) OR without_report BETWEEN 1 AND 4)
       AND greatest(max(utilization), without_report) >= 5
)
SELECT *, row_number() OVER (
              PARTITION BY set_id, report_id ORDER BY lob, lobdesc, benefit = 'Other', utilization DESC, benefit
          )::INT AS pos
FROM (
    SELECT set_id, report_id, lob, lobdesc,
           if(u.utilization < 5 OR without_report IS NOT NULL, 'Other', benefitdescription) AS benefit,
           sum(u.utilization)::BIGINT AS utilization
    FROM utilization_by_family AS u LEFT JOIN withheld USING (set_id, lob, lobdesc, benefitdescription)
    WHERE set_id IN (SELECT set_id FROM withheld)
    GROUP BY ALL
)
