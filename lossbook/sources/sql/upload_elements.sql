-- uses: validate_uploads
SELECT upload_id AS file_id, generate_subscripts(elements, 1) - 1 AS set_id, unnest(elements) AS request,
       '$.grpnums' AS numbers_path, true AS may_separate
FROM (
    SELECT upload_id, json_extract(CASE WHEN refusal IS NULL THEN payload END, '$.batchdata[*]') AS elements
    FROM batch_uploads JOIN validate_uploads USING (upload_id)
)
