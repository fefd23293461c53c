-- uses: legacy_elements as elements, decoded_elements
SELECT file_id AS config_id, * EXCLUDE (file_id, report_type) FROM decoded_elements
