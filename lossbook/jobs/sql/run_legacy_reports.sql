-- uses: legacy_batch as batch, group_roster, experience_summary as figures, printed_figures
SELECT config_id, shown_id AS set_id, lob, lobdesc, expyr,
       coalesce(title, if(number_count = 1, coalesce(own_name, 'Unknown Group'), 'Multiple Groups')) AS title,
       fromdate, thrudate, earned_premium, incurred_claims, loss_ratio
FROM printed_figures
JOIN accepted_requests USING (set_id)
LEFT JOIN (
    SELECT set_id, first(prmgrpname ORDER BY pos) AS own_name
    FROM group_roster JOIN requested_numbers USING (set_id, grpnum)
    GROUP BY set_id
) USING (set_id)
