-- The fields of the waiting incident reports.
-- uses: waiting_texts
SELECT file_id, failed, store_number, store_location, fields['date/time'] AS incident_date,
    fields['incident type'] AS incident_type, string_split(fields['severity'], ' ')[1] AS severity,
    fields['reported by'] AS reported_by, sections['incident description'] AS description,
    sections['root cause'] AS root_cause, sections['corrective actions'] AS corrective_actions,
    nullif(regexp_extract(text, '\$[0-9]+(,[0-9]{3})*(\.[0-9]+)?'), '') AS estimated_cost
FROM waiting_texts LEFT JOIN staged_files USING (relative_path)
WHERE form = 'INCIDENT'
