-- Each indexed chunk with its numbers of tokens and readers.
-- uses: chunk_entries, document_permissions
SELECT chunk_id, file_id, full_name, len(tokens) AS token_count, coalesce(reader_count, 0) AS reader_count
FROM chunk_entries LEFT JOIN document_permissions USING (file_id)
