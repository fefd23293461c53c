-- uses: bucket_small_counts
SELECT set_id, report_id, lob,
       row_number() OVER (PARTITION BY set_id, report_id ORDER BY lob)::INT AS section_pos,
       min(lobdesc) AS name, list(struct_pack(benefit, utilization) ORDER BY pos) AS records
FROM bucket_small_counts
GROUP BY set_id, report_id, lob
