SELECT upload_id, refusal,
       CASE WHEN refusal IS NULL THEN json_array_length(document, '$.batchdata')::INT END AS request_count
FROM (
    SELECT upload_id,
           CASE WHEN json_valid(payload) THEN payload END AS document,
           CASE WHEN NOT ends_with(lower(file_name), '.json') THEN 'bad_extension'
                WHEN document IS NULL THEN 'bad_json'
                WHEN json_type(document, '$.batchdata') IS DISTINCT FROM 'ARRAY' THEN 'no_batch_list'
           END AS refusal
    FROM batch_uploads
)
