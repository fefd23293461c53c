SELECT grpnum, lob, lobdesc, expyr,
       coalesce(sum(earnedprem), 0)::DECIMAL(28, 2) AS earnedprem,
       coalesce(sum(incclaims), 0)::DECIMAL(28, 2) AS incclaims,
       count(*) AS row_count, max(loadts) AS last_loadts,
       count(DISTINCT greatest(date_trunc('quarter', loadts), TIMESTAMP '2024-10-01'))::INT AS load_count
FROM experience
WHERE grpnum IS NOT NULL AND lob IS NOT NULL AND lobdesc IS NOT NULL AND expyr IS NOT NULL
GROUP BY ALL
