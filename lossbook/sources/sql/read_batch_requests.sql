-- uses: decoded_elements
SELECT file_id AS upload_id, * EXCLUDE (file_id) FROM decoded_elements
