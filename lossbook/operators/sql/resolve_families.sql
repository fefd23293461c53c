-- uses: requested_numbers
SELECT set_id, grpuid, count(DISTINCT grpnum) AS matched_numbers,
       count(*) FILTER (grpsystem IN ('WYN', 'GEN')) > 0 AS via_current_system
FROM requested_numbers JOIN group_control USING (grpnum)
WHERE grpuid IS NOT NULL
GROUP BY ALL
