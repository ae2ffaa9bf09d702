-- Each store's dated documents in calendar order.
-- uses: calendar_days
SELECT store_number, row_number() OVER story AS event_number, file_id, doc_type, event_day,
    (event_day - lag(event_day) OVER story)::INT AS days_since_previous
FROM (
    SELECT DISTINCT store_number, file_id, doc_type, day AS event_day
    FROM payloads JOIN calendar_days ON date_text = CASE doc_type
        WHEN 'INSPECTION' THEN payload ->> '$.inspection_date'
        WHEN 'MAINTENANCE' THEN payload ->> '$.date_opened'
        WHEN 'INCIDENT' THEN payload ->> '$.incident_date'
        WHEN 'PLANOGRAM' THEN payload ->> '$.audit_date'
    END
    WHERE store_number IS NOT NULL
)
WINDOW story AS (PARTITION BY store_number ORDER BY event_day, file_id, doc_type)
