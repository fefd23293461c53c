WITH RECURSIVE pointers AS (
    SELECT [grpsystem, grpnum] AS record,
           first([prmsystem, prmgrpnum] ORDER BY prmsystem = grpsystem AND prmgrpnum = grpnum DESC, prmsystem, prmgrpnum)
               FILTER (prmsystem IS NOT NULL AND prmgrpnum IS NOT NULL) AS target
    FROM group_control
    WHERE grpsystem IS NOT NULL AND grpnum IS NOT NULL
    GROUP BY grpsystem, grpnum
), walks AS (
    SELECT record AS origin, record, [record] AS visited FROM pointers
    UNION ALL
    SELECT origin, target, list_append(visited, target)
    FROM walks JOIN pointers USING (record)
    WHERE NOT list_contains(visited, target)
)
SELECT origin[1] AS grpsystem, origin[2] AS grpnum,
       CASE WHEN target IS NULL THEN 'broken' WHEN target = record THEN 'resolved' ELSE 'cycle' END AS outcome,
       CASE WHEN outcome = 'resolved' THEN record[1] END AS root_system,
       CASE WHEN outcome = 'resolved' THEN record[2] END AS root_grpnum,
       CASE WHEN outcome = 'resolved' THEN (len(visited) - 1)::INT END AS hops
FROM walks LEFT JOIN pointers USING (record)
QUALIFY row_number() OVER (PARTITION BY origin ORDER BY len(visited) DESC) = 1
