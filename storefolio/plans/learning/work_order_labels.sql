-- The split and label of each staged work order.
-- uses: payloads
SELECT relative_path,
    CASE WHEN min(payload) IS NULL THEN 'unlabelled' WHEN sha256(relative_path) < '3' THEN 'test' ELSE 'train'
        END AS data_split,
    min(payload) AS label
FROM staged_files
LEFT JOIN (FROM payloads WHERE doc_type = 'MAINTENANCE' AND json_type(payload) = 'OBJECT') USING (relative_path)
WHERE text IS NOT NULL
    AND relative_path IN (SELECT staged_file_path FROM doc_classify_raw WHERE doc_type = 'MAINTENANCE')
GROUP BY relative_path
