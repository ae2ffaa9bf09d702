-- Each document with its staged paths.
-- uses: registry_matches
SELECT DISTINCT file_id, file_name, regexp_replace(doc_id, '-', '_') AS staged_file_path
FROM registry_matches
