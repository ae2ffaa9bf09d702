-- The four structured tables, stacked.
-- uses: inspection_findings, maintenance_orders, incident_reports, planogram_findings
SELECT 'inspection_findings' AS table_name, * FROM inspection_findings
UNION ALL BY NAME SELECT 'maintenance_orders' AS table_name, * FROM maintenance_orders
UNION ALL BY NAME SELECT 'incident_reports' AS table_name, * FROM incident_reports
UNION ALL BY NAME SELECT 'planogram_findings' AS table_name, * FROM planogram_findings
