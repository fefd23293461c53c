-- uses: handed_in_figures as figures, printed_figures
WITH folded AS (
    SELECT input_id, lob, lobdesc, if(total < 5, 'Other', benefitdescription) AS benefit, sum(total)::BIGINT AS uses
    FROM (
        SELECT input_id, lob, lobdesc, benefitdescription, coalesce(sum(utilization), 0) AS total
        FROM read_report_inputs
        WHERE section = 'utilization' AND lob IS NOT NULL AND lobdesc IS NOT NULL AND benefitdescription IS NOT NULL
        GROUP BY ALL
    )
    GROUP BY ALL
), lines AS (
    SELECT input_id, 'experience' AS section, pos, lob, lobdesc, expyr::VARCHAR AS caption,
           earned_premium, incurred_claims, loss_ratio, NULL::BIGINT AS utilization
    FROM printed_figures
    UNION ALL
    SELECT input_id, 'utilization',
           row_number() OVER (PARTITION BY input_id ORDER BY lob, lobdesc, benefit = 'Other', uses DESC, benefit),
           lob, lobdesc, benefit, NULL, NULL, NULL, uses
    FROM folded
)
SELECT input_id, section, pos::INT AS pos, payload ->> '$.title' AS title, lob,
       first(lobdesc) OVER (PARTITION BY input_id, section, lob ORDER BY pos) AS section_name,
       caption, earned_premium, incurred_claims, loss_ratio, utilization
FROM lines JOIN report_inputs USING (input_id)
