-- Each date text of the payloads that starts with a real date, and that date.
-- uses: payloads
SELECT DISTINCT date_text, coalesce(
    try_strptime(regexp_extract(date_text, '^(January|February|March|April|May|June|July|August|September|October|'
        || 'November|December) [0-9]{1,2}, [0-9]{4}'), '%B %d, %Y'),
    try_strptime(regexp_extract(date_text, '^[0-9]{4}-[0-9]{2}-[0-9]{2}'), '%Y-%m-%d')
)::DATE AS day
FROM (
    SELECT unnest(payload ->> ['$.inspection_date', '$.date_opened', '$.incident_date', '$.audit_date']) AS date_text
    FROM payloads
)
WHERE year(day) > 0
