-- The rows that one cycle adds to the landing tables, and their rows afterwards.
-- uses: classify_new_documents, unextracted_documents, text_lines
SELECT doc_type,
    count(*) FILTER (is_new AND step = 'classify') AS classified_added,
    count(*) FILTER (is_new AND step = 'extract') AS extracted_added,
    count(*) FILTER (failed) AS failed_added,
    count(*) FILTER (step = 'classify') AS classified_total,
    count(*) FILTER (step = 'extract') AS extracted_total
FROM (
    SELECT doc_type, 'classify' AS step, false AS is_new, false AS failed FROM doc_classify_raw
    UNION ALL SELECT doc_type, 'extract', false, false FROM doc_extract_raw
    UNION ALL SELECT doc_type, 'classify', true, false FROM classify_new_documents
    UNION ALL SELECT doc_type, 'extract', true, staged_file_path NOT IN (SELECT relative_path FROM text_lines)
    FROM (FROM unextracted_documents UNION ALL BY NAME FROM classify_new_documents WHERE doc_type <> 'UNKNOWN')
)
GROUP BY doc_type
