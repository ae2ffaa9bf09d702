-- One searchable row per structured row.
-- uses: inspection_findings, maintenance_orders, incident_reports, planogram_findings
SELECT store_number, doc_type, severity, lead || coalesce(dash || coalesce(outcome, ''), '') AS search_text, file_name,
    event_date
FROM (
    SELECT store_number, file_name, 'INSPECTION', severity, inspection_date, finding_description, ' — ',
        corrective_action
    FROM inspection_findings
    UNION ALL
    SELECT store_number, file_name, 'MAINTENANCE', priority, date_opened, wo_number || ': ' || problem_description,
        ' — ', resolution
    FROM maintenance_orders
    UNION ALL
    SELECT store_number, file_name, 'INCIDENT', severity, incident_date, incident_type || ': ' || description, ' — ',
        root_cause
    FROM incident_reports
    UNION ALL
    SELECT store_number, file_name, 'PLANOGRAM', compliance_status, audit_date,
        department || ': ' || finding_description, NULL, NULL
    FROM planogram_findings
) AS pieces(store_number, file_name, doc_type, severity, event_date, lead, dash, outcome)
