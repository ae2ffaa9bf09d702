-- The current PDF and XLSX files, with their names and bytes.
-- uses: latest_files
SELECT file_id, full_name, content,
    string_split(full_name, '/')[-1] AS file_name,
    file_id || '-' || file_name AS doc_id,
    regexp_replace(doc_id, '-', '_') AS staged_file_path
FROM latest_files
WHERE full_name ILIKE '%.pdf' OR full_name ILIKE '%.xlsx'
