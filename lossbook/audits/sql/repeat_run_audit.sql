WITH runs AS (
    SELECT grplist, runts, min(username) AS username FROM utilization_log GROUP BY grplist, runts
)
SELECT grplist, this.runts, this.username, max(earlier.runts) AS previous_runts,
       first(earlier.username ORDER BY earlier.runts DESC) AS previous_username, count(*) AS runs_in_lookback
FROM runs AS this JOIN runs AS earlier USING (grplist)
WHERE earlier.runts < this.runts AND earlier.runts >= this.runts - INTERVAL 183 DAY
GROUP BY ALL
