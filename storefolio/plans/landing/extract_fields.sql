-- The follow-up fields of every staged file.
-- uses: text_fields, text_sections
SELECT relative_path, fields['assigned to'] AS assigned_to, fields['auditor'] AS auditor, fields['date'] AS doc_date,
    sections['root cause'] AS root_cause, sections['corrective actions'] AS corrective_actions
FROM staged_files
LEFT JOIN text_fields USING (relative_path)
LEFT JOIN (FROM text_sections WHERE form = 'follow-up') USING (relative_path)
