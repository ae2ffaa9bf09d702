-- Header and findings of the waiting inspections.
-- uses: waiting_texts, text_findings
SELECT file_id, finding_index, failed, store_number, store_location, fields['date'] AS inspection_date, inspection_type,
    fields['inspector'] AS inspector_name, fields['result'] AS overall_result,
    level AS severity, finding_description, corrective_action
FROM waiting_texts
LEFT JOIN text_findings USING (relative_path, form)
LEFT JOIN (
    SELECT relative_path, arg_min(line, line_number) AS inspection_type
    FROM text_lines
    WHERE contains(folded, 'inspection')
    GROUP BY ALL
) USING (relative_path)
WHERE form = 'INSPECTION'
