-- The indexed chunks with their tokens.
-- uses: described_chunks
SELECT DISTINCT ON (chunk_id) *, regexp_extract_all(lower(chunk), '[\p{L}\p{N}]+') AS tokens
FROM described_chunks
WHERE chunk IS NOT NULL
