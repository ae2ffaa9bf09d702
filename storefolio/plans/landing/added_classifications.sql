-- The type of each waiting document, without its name.
-- uses: classify_new_documents
SELECT * EXCLUDE (file_name) FROM classify_new_documents
