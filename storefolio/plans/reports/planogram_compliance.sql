-- Non-compliant findings per store, department and audit score.
-- uses: planogram_findings
SELECT store_number, department, overall_compliance,
    count(*) FILTER (compliance_status = 'NON-COMPLIANT') AS non_compliant
FROM planogram_findings
GROUP BY ALL
