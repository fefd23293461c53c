-- uses: printed_figures
SELECT set_id, report_id, lob,
       row_number() OVER (PARTITION BY set_id, report_id ORDER BY lob)::INT AS section_pos,
       first(lobdesc ORDER BY pos) AS name, list(expyr ORDER BY pos) AS years,
       list(earned_premium ORDER BY pos) AS earned_premium, list(incurred_claims ORDER BY pos) AS incurred_claims,
       list(loss_ratio ORDER BY pos) AS loss_ratio
FROM printed_figures
GROUP BY set_id, report_id, lob
