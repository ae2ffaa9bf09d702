-- Incidents with others of their type at their store in the 30 days up to them.
-- uses: incident_reports, calendar_days
WITH incidents AS (
    SELECT DISTINCT store_number, incident_type, file_id, day AS incident_day
    FROM incident_reports JOIN calendar_days ON incident_date = date_text
)
SELECT this.*, count(*) - 1 AS recent_count
FROM incidents this JOIN incidents earlier USING (store_number, incident_type)
WHERE this.incident_day - earlier.incident_day BETWEEN 0 AND 30
GROUP BY ALL
HAVING recent_count > 0
