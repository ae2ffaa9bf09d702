-- One name and staged path per chunked and registered document.
-- uses: registry_matches
SELECT file_id, min(file_name) AS file_name, regexp_replace(min(doc_id), '-', '_') AS staged_file_path
FROM registry_matches
GROUP BY file_id
