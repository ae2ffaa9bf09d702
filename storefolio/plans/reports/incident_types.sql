-- Incidents per store, type and severity.
-- uses: incident_reports
SELECT store_number, incident_type, severity, count(*) AS incidents FROM incident_reports GROUP BY ALL
