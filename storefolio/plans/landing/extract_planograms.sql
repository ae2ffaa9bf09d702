-- Header and findings of the waiting shelf audits.
-- uses: waiting_texts, text_findings
SELECT file_id, finding_index, failed, store_number, store_location, fields['audit date'] AS audit_date,
    fields['department'] AS department, fields['planogram'] AS planogram_id, fields['compliance'] AS overall_compliance,
    level AS compliance_status, finding_description
FROM waiting_texts LEFT JOIN text_findings USING (relative_path, form)
WHERE form = 'PLANOGRAM'
