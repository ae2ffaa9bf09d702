-- Inspections and incidents per store, and the severe ones.
-- uses: structured_rows
SELECT store_number, count(DISTINCT file_id) AS total_docs,
    count(DISTINCT file_id) FILTER (severity IN ('Critical', 'Major', 'HIGH')) AS high_severity_docs
FROM structured_rows
WHERE table_name IN ('inspection_findings', 'incident_reports')
GROUP BY ALL
