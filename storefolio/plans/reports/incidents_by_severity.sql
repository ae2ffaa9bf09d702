-- The rows of the incident listing.
-- uses: incident_reports
SELECT store_number, incident_type, severity, incident_date FROM incident_reports
