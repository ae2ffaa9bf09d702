-- One row per shelf-audit finding.
-- uses: payloads
SELECT file_id, file_name, store_number,
    payload ->> '$.store_location' AS store_location,
    payload ->> '$.audit_date' AS audit_date,
    payload ->> '$.department' AS department,
    payload ->> '$.planogram_id' AS planogram_id,
    payload ->> '$.overall_compliance' AS overall_compliance,
    payload ->> ('$.findings.Status[' || i || ']') AS compliance_status,
    payload ->> ('$.findings.Description[' || i || ']') AS finding_description,
    extract_ts
FROM (SELECT *, unnest(range(json_array_length(payload, '$.findings.Status')::BIGINT)) AS i FROM payloads)
WHERE doc_type = 'PLANOGRAM' AND i < json_array_length(payload, '$.findings.Description')
