-- uses: upload_elements as elements
SELECT file_id, set_id,
       CASE WHEN json_type(request, numbers_path) = 'ARRAY'
                THEN [CASE WHEN json_type(n) IN text_types THEN n ->> '$' END
                      FOR n IN json_extract(json_extract(request, numbers_path), '$[*]')]
            WHEN json_type(request, numbers_path) IN text_types THEN [request ->> numbers_path]
       END AS grpnums,
       CASE WHEN json_type(request, '$.fromdate') IN text_types THEN request ->> '$.fromdate' END AS fromdate,
       CASE WHEN json_type(request, '$.thrudate') IN text_types THEN request ->> '$.thrudate' END AS thrudate,
       CASE WHEN json_type(request, '$.title') IN text_types THEN request ->> '$.title' END AS title,
       CASE WHEN may_separate AND json_type(request, '$.runSeparate') = 'BOOLEAN'
            THEN (request ->> '$.runSeparate') = 'true'
       END AS run_separate,
       CASE WHEN json_type(request, '$.reportType') IN text_types THEN request ->> '$.reportType' END AS report_type
FROM (SELECT *, ['VARCHAR', 'BIGINT', 'UBIGINT'] AS text_types FROM elements)
