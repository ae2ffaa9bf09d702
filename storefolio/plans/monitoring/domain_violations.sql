-- Values outside their declared lists.
-- uses: inspection_findings, maintenance_orders, incident_reports, planogram_findings
SELECT table_name, column_name, found_value, count(*) AS row_count
FROM (
    SELECT 'inspection_findings', 'severity', severity,
        ['Critical', 'Major', 'Minor', 'Observation', 'Violation', 'Compliant']
    FROM inspection_findings
    UNION ALL SELECT 'maintenance_orders', 'priority', priority, ['EMERGENCY', 'HIGH', 'MEDIUM', 'LOW']
    FROM maintenance_orders
    UNION ALL SELECT 'maintenance_orders', 'category', category, ['Refrigeration', 'HVAC', 'Plumbing', 'Electrical']
    FROM maintenance_orders
    UNION ALL SELECT 'maintenance_orders', 'status', status, ['OPEN', 'CLOSED']
    FROM maintenance_orders
    UNION ALL SELECT 'incident_reports', 'severity', severity, ['HIGH', 'MODERATE', 'LOW']
    FROM incident_reports
    UNION ALL SELECT 'planogram_findings', 'compliance_status', compliance_status,
        ['COMPLIANT', 'NON-COMPLIANT', 'OBSERVATION']
    FROM planogram_findings
) AS checks(table_name, column_name, found_value, allowed)
WHERE found_value IS NULL OR NOT list_contains(allowed, found_value)
GROUP BY ALL
