-- Each chunked id and name beside every registry id that starts with the id.
-- uses: described_chunks
SELECT file_id, file_name, doc_id
FROM (
    SELECT DISTINCT file_id, nullif(string_split(full_name, '/')[-1], '') AS file_name
    FROM described_chunks
    WHERE file_id <> ''
) JOIN file_hashes ON starts_with(doc_id, file_id)
