-- The number of readers of each document.
-- uses: document_permissions
SELECT file_id, reader_count FROM document_permissions
