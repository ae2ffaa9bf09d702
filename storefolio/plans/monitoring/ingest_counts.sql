-- The sizes of stage, chunk table and registry.
-- uses: described_chunks
SELECT (SELECT count(*) FROM staged_files) AS stage_files,
    (SELECT count(DISTINCT file_id) FROM described_chunks) AS chunked_docs,
    (SELECT count(*) FROM file_hashes) AS registry_rows
