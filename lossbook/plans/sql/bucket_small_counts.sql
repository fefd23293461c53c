-- uses: utilization_by_family
SELECT *, row_number() OVER (
              PARTITION BY set_id, report_id ORDER BY lob, lobdesc, benefit = 'Other', utilization DESC, benefit
          )::INT AS pos
FROM (
    SELECT set_id, report_id, lob, lobdesc, if(u.utilization < 5, 'Other', benefitdescription) AS benefit,
           sum(u.utilization)::BIGINT AS utilization
    FROM utilization_by_family AS u
    GROUP BY ALL
)
