SELECT config_id AS file_id, generate_subscripts(elements, 1) - 1 AS set_id, unnest(elements) AS request,
       '$.grpnum' AS numbers_path, has_config AS may_separate
FROM (
    SELECT config_id,
           (CASE WHEN json_valid(payload) THEN payload END)::JSON AS document,
           coalesce(json_type(document, '$.config') != 'NULL', false) AS has_config,
           CASE WHEN json_type(document, '$.config') = 'ARRAY' THEN json_extract(document, '$.config[*]')
                WHEN has_config THEN [json_extract(document, '$.config')]
                WHEN json_type(document, '$.grpnum') != 'NULL' AND json_type(document, '$.fromdate') != 'NULL'
                     AND json_type(document, '$.thrudate') != 'NULL' THEN [document]
           END AS elements
    FROM legacy_configs
)
