-- The files of the flat stage.
-- uses: current_documents
SELECT staged_file_path AS relative_path, arg_min(octet_length(content), file_id) AS size_bytes
FROM current_documents
WHERE NOT contains(staged_file_path, '/')
GROUP BY ALL
