-- Critical and major findings per store, straight from the staged text.
-- uses: text_types, text_fields, text_findings
SELECT nullif(regexp_extract(fields['location'], '#([0-9]+)', 1), '') AS store_number, count(*) AS critical_findings
FROM text_types JOIN text_fields USING (relative_path) JOIN text_findings USING (relative_path)
WHERE doc_type = 'INSPECTION' AND form = doc_type AND level IN ('Critical', 'Major')
GROUP BY ALL
