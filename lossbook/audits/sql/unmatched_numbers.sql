WITH known AS (
    SELECT DISTINCT grpnum AS number FROM group_control WHERE grpuid IS NOT NULL
), elements AS (
    SELECT set_id, (generate_subscripts(grpnums, 1) - 1)::INT AS pos, unnest(grpnums) AS grpnum FROM report_requests
)
SELECT set_id, pos, grpnum, repaired.number AS suggestion,
       set_id NOT IN (SELECT set_id FROM elements JOIN known ON number = grpnum) AS request_empty
FROM elements
ANTI JOIN known ON known.number = grpnum
LEFT JOIN known AS repaired
    ON repaired.number = lpad(nullif(regexp_extract(grpnum, '^ *([0-9]{1,10}) *$', 1), ''), 10, '0')
WHERE grpnum IS NOT NULL
