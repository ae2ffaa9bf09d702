-- Every distinct finding beside every distinct open order of its store.
-- uses: inspection_findings, maintenance_orders
SELECT *
FROM (SELECT DISTINCT store_number, severity, finding_description FROM inspection_findings)
JOIN (SELECT DISTINCT store_number, wo_number, category, status FROM maintenance_orders WHERE status = 'OPEN')
    USING (store_number)
