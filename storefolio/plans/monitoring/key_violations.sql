-- Key values that repeat or hold a null.
-- uses: inspection_findings, maintenance_orders, incident_reports, planogram_findings
SELECT table_name, file_id, finding_level, finding_description, count(*) AS row_count,
    ends_with(table_name, 'findings') AND finding_level || finding_description IS NULL AS has_null
FROM (
    SELECT 'inspection_findings', file_id, severity, finding_description FROM inspection_findings
    UNION ALL SELECT 'planogram_findings', file_id, compliance_status, finding_description FROM planogram_findings
    UNION ALL SELECT 'maintenance_orders', file_id, NULL, NULL FROM maintenance_orders
    UNION ALL SELECT 'incident_reports', file_id, NULL, NULL FROM incident_reports
) AS declared(table_name, file_id, finding_level, finding_description)
GROUP BY table_name, file_id, finding_level, finding_description
HAVING row_count > 1 OR has_null
