-- The label and split of each staged text that is not blank.
-- uses: text_lines
SELECT relative_path,
    CASE WHEN min(doc_type) IS NULL THEN 'unlabelled' WHEN sha256(relative_path) < '3' THEN 'test' ELSE 'train'
        END AS data_split,
    min(doc_type) AS known_type
FROM (SELECT DISTINCT relative_path FROM text_lines) LEFT JOIN doc_classify_raw ON staged_file_path = relative_path
GROUP BY relative_path
