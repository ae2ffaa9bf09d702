-- Names and content hash of each current document.
-- uses: current_documents
SELECT file_id, full_name, file_name, doc_id, staged_file_path, sha256(content) AS sha256
FROM current_documents
