-- uses: batch
SELECT DISTINCT * FROM (SELECT set_id, unnest(grpnums) AS grpnum FROM batch) WHERE grpnum IS NOT NULL
