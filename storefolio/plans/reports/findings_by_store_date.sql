-- The rows of the findings listing.
-- uses: inspection_findings
SELECT store_number, inspection_date, severity, finding_description FROM inspection_findings
