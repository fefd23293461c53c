-- uses: requested_numbers
SELECT set_id, grpnum, count(*) AS run_count, count(DISTINCT username) AS user_count,
       min(runts) AS first_runts, max(runts) AS last_runts
FROM requested_numbers JOIN batch USING (set_id) JOIN utilization_log ON grplist = grpnum
WHERE runts >= clock - INTERVAL 183 DAY
GROUP BY ALL
