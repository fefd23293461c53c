WITH listings AS (
    SELECT *, coalesce(grpnum = prmgrpnum AND grpsystem = prmsystem, false) AS is_primary,
           count(*) OVER (PARTITION BY grpuid, grpnum) AS copies,
           count(DISTINCT grpuid) OVER (PARTITION BY grpnum) AS families
    FROM group_control
    WHERE grpuid IS NOT NULL
)
SELECT grpuid, count(*) AS row_count, count(DISTINCT grpnum) AS number_count,
       count(*) FILTER (is_primary) AS primary_count,
       count(*) FILTER (is_primary AND prmgrpname IS NULL) AS unnamed_primaries,
       count(DISTINCT grpnum) FILTER (copies > 1) AS repeated_numbers,
       count(DISTINCT grpnum) FILTER (families > 1) AS shared_numbers,
       count(grpnum) FILTER (grpsystem IN ('WYN', 'GEN')) > 0 AS reachable,
       reachable AND primary_count = 1 AND unnamed_primaries = 0 AND repeated_numbers = 0 AND shared_numbers = 0 AS sound
FROM listings
GROUP BY grpuid
