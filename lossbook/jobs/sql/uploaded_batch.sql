-- The requests of all uploads as one batch, each under its upload's clock.
-- uses: read_batch_requests
SELECT request.* EXCLUDE (set_id), row_number() OVER (ORDER BY upload_id, request.set_id) AS set_id,
       request.set_id AS shown_id, uploaded_ts AS clock
FROM read_batch_requests AS request JOIN batch_uploads USING (upload_id)
