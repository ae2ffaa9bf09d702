-- The type of each document that waits for classification.
-- uses: unclassified_documents, text_types
SELECT file_id, file_name, staged_file_path, coalesce(doc_type, 'UNKNOWN') AS doc_type, classify_label
FROM unclassified_documents LEFT JOIN text_types ON staged_file_path = relative_path
