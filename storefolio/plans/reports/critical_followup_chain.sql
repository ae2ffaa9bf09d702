-- The order, incident and inspection that followed each critical inspection.
-- uses: inspection_findings, maintenance_orders, incident_reports, calendar_days
WITH inspections AS (
    SELECT store_number, file_id, day, count(*) FILTER (severity = 'Critical') > 0 AS is_critical
    FROM inspection_findings JOIN calendar_days ON inspection_date = date_text
    WHERE store_number IS NOT NULL
    GROUP BY ALL
), emergencies AS (
    SELECT store_number, file_id, day FROM maintenance_orders JOIN calendar_days ON date_opened = date_text
    WHERE priority = 'EMERGENCY'
), incidents AS (
    SELECT store_number, file_id, day FROM incident_reports JOIN calendar_days ON incident_date = date_text
)
SELECT c.store_number, c.file_id, c.day AS inspection_day, o.file_id AS order_file_id, o.day AS order_day,
    i.file_id AS incident_file_id, i.day AS incident_day,
    f.file_id AS followup_file_id, f.day AS followup_day, NOT f.is_critical AS followup_clear
FROM inspections c
LEFT JOIN LATERAL (
    FROM emergencies WHERE store_number = c.store_number AND day >= c.day ORDER BY day, file_id LIMIT 1
) o ON true
LEFT JOIN LATERAL (
    FROM incidents WHERE store_number = c.store_number AND day >= o.day ORDER BY day, file_id LIMIT 1
) i ON true
LEFT JOIN LATERAL (
    FROM inspections WHERE store_number = c.store_number AND day > c.day ORDER BY day, file_id LIMIT 1
) f ON true
WHERE c.is_critical
