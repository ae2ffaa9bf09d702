-- The non-compliant shelf findings.
-- uses: planogram_findings
SELECT store_number, department, overall_compliance, compliance_status, finding_description
FROM planogram_findings
WHERE compliance_status = 'NON-COMPLIANT'
