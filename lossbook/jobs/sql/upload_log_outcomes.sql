-- uses: uploaded_batch as batch, log_outcomes
SELECT upload_id, log_outcomes.* REPLACE (shown_id AS set_id) FROM log_outcomes JOIN batch USING (set_id)
