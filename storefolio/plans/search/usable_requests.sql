-- The usable requests with their service, tokens and embedding.
-- uses: validate_search_requests
SELECT *, regexp_extract_all(lower(query_text), '[\p{L}\p{N}]+') AS words
FROM validate_search_requests JOIN search_requests USING (request_id)
WHERE is_valid
