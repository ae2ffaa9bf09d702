-- Each classification row with its staged file.
SELECT file_id, staged_file_path, relative_path IS NOT NULL AS file_found, last_modified, text
FROM doc_classify_raw LEFT JOIN staged_files ON staged_file_path = relative_path
