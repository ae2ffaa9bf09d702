-- The classified documents without an extraction row.
SELECT file_id, file_name, staged_file_path, doc_type
FROM doc_classify_raw
WHERE doc_type IN ('INSPECTION', 'MAINTENANCE', 'INCIDENT', 'PLANOGRAM')
    AND file_id NOT IN (SELECT file_id FROM doc_extract_raw)
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY staged_file_path, doc_type, file_name NULLS LAST) = 1
