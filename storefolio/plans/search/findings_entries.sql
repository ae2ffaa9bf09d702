-- The indexed findings with their tokens, numbered in the order that breaks ties.
-- uses: search_corpus
SELECT *, regexp_extract_all(lower(search_text), '[\p{L}\p{N}]+') AS tokens,
    row_number() OVER (ORDER BY store_number, doc_type, severity, search_text, file_name, event_date) AS entry_id
FROM search_corpus
WHERE search_text IS NOT NULL
