-- The synced documents without a classification.
-- uses: synced_documents
SELECT * FROM synced_documents ANTI JOIN doc_classify_raw USING (file_id)
