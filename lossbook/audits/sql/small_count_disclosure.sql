-- uses: utilization_by_family
SELECT set_id, lob, lobdesc, benefitdescription,
       max(u.report_id) FILTER (is_hidden) AS report_id, max(utilization) FILTER (is_hidden) AS hidden_count,
       max(utilization) FILTER (u.report_id = -1) AS combined_count
FROM (SELECT *, report_id >= 0 AND utilization < 5 AS is_hidden FROM utilization_by_family) AS u
WHERE benefitdescription != 'Other'
GROUP BY set_id, lob, lobdesc, benefitdescription
HAVING combined_count >= 5 AND count(*) FILTER (is_hidden) = 1 AND hidden_count BETWEEN 1 AND 4
   AND sum(utilization) FILTER (u.report_id >= 0) = combined_count
