-- Each document that waits for extraction, with its store, fields and sections.
-- uses: unextracted_documents, text_fields, text_sections
SELECT file_id, relative_path, form, failed, fields, sections,
    nullif(regexp_extract(store, '#[0-9]+'), '') AS store_number,
    CASE WHEN contains(store, ' -- ') THEN substr(store, strpos(store, ' -- ') + 4) END AS store_location
FROM (
    SELECT *, text_fields.relative_path IS NULL AS failed, fields[if(form = 'PLANOGRAM', 'store', 'location')] AS store
    FROM (SELECT file_id, staged_file_path AS relative_path, doc_type AS form FROM unextracted_documents)
    LEFT JOIN text_fields USING (relative_path)
    LEFT JOIN text_sections USING (relative_path, form)
)
