-- The stages that hold each known file.
-- uses: described_chunks
WITH registered AS (
    SELECT split_part(doc_id, '-', 1) AS file_id, regexp_replace(doc_id, '-', '_') AS relative_path FROM file_hashes
)
SELECT file_id,
    file_id IN (SELECT file_id FROM described_chunks WHERE file_id IS NOT NULL) AS chunked,
    file_id IN (SELECT file_id FROM registered) AS registered,
    file_id IN (SELECT file_id FROM registered JOIN staged_files USING (relative_path)) AS staged,
    file_id IN (SELECT file_id FROM doc_classify_raw) AS classified,
    file_id IN (SELECT file_id FROM doc_extract_raw) AS extracted
FROM (
    SELECT file_id FROM described_chunks
    UNION SELECT file_id FROM registered
    UNION SELECT file_id FROM doc_classify_raw
    UNION SELECT file_id FROM doc_extract_raw
)
WHERE file_id <> ''
