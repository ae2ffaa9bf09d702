-- All seven measures of every store, each over its own table.
-- uses: inspection_findings, maintenance_orders, incident_reports, planogram_findings
SELECT store_number, coalesce(COLUMNS('_count$'), 0)
FROM (
    SELECT store_number, count(*) AS finding_count, count(DISTINCT file_id) AS inspection_count
    FROM inspection_findings GROUP BY ALL
)
FULL JOIN (
    SELECT store_number, count(*) AS order_count, count(*) FILTER (status = 'OPEN') AS open_order_count
    FROM maintenance_orders GROUP BY ALL
) USING (store_number)
FULL JOIN (SELECT store_number, count(*) AS incident_count FROM incident_reports GROUP BY ALL) USING (store_number)
FULL JOIN (
    SELECT store_number, count(*) AS planogram_finding_count,
        count(*) FILTER (compliance_status = 'NON-COMPLIANT') AS non_compliant_count
    FROM planogram_findings GROUP BY ALL
) USING (store_number)
WHERE store_number IS NOT NULL
