-- What becomes of every synced document when it is classified and extracted anew.
-- uses: synced_documents, text_types, text_fields, text_sections, text_findings
SELECT file_id, form AS doc_type,
    CASE WHEN form <> 'UNKNOWN'
        THEN nullif(regexp_extract(fields[if(form = 'PLANOGRAM', 'store', 'location')], '#([0-9]+)', 1), '')
            END AS store_number,
    if(form IN ('MAINTENANCE', 'INCIDENT'), 1, coalesce(findings, 0)) AS derived_rows,
    coalesce(CASE
        WHEN form = 'INSPECTION' THEN described
        WHEN form = 'PLANOGRAM' AND fields['department'] IS NOT NULL THEN described
        WHEN form = 'INCIDENT' AND fields['incident type'] || sections['incident description'] IS NOT NULL THEN 1
        WHEN form = 'MAINTENANCE' AND sections['problem description'] IS NOT NULL
            AND relative_path IN (SELECT relative_path FROM text_lines WHERE starts_with(folded, 'wo-')) THEN 1
    END, 0) AS searchable_rows
FROM (
    SELECT file_id, staged_file_path AS relative_path, coalesce(doc_type, 'UNKNOWN') AS form
    FROM synced_documents LEFT JOIN text_types ON staged_file_path = text_types.relative_path
)
LEFT JOIN text_fields USING (relative_path)
LEFT JOIN text_sections USING (relative_path, form)
LEFT JOIN (
    SELECT relative_path, form, count(*) AS findings, count(finding_description) AS described
    FROM text_findings GROUP BY ALL
) USING (relative_path, form)
