-- uses: group_lists, experience_sections, utilization_sections
SELECT set_id, report_id, title, fromdate, thrudate, roster,
       CASE WHEN report_type != 'U' THEN coalesce(money.sections, []) END AS experience,
       CASE WHEN report_type != 'E' THEN coalesce(uses.sections, []) END AS utilization
FROM report_index
JOIN group_lists USING (set_id, report_id)
LEFT JOIN (
    SELECT set_id, report_id,
           list(struct_pack(lob, name, years, earned_premium, incurred_claims, loss_ratio) ORDER BY section_pos) AS sections
    FROM experience_sections
    GROUP BY ALL
) AS money USING (set_id, report_id)
LEFT JOIN (
    SELECT set_id, report_id, list(struct_pack(lob, name, records) ORDER BY section_pos) AS sections
    FROM utilization_sections
    GROUP BY ALL
) AS uses USING (set_id, report_id)
