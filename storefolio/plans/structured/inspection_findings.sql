-- One row per inspection finding.
-- uses: payloads
SELECT file_id, file_name, store_number,
    payload ->> '$.store_location' AS store_location,
    payload ->> '$.inspection_date' AS inspection_date,
    payload ->> '$.inspection_type' AS inspection_type,
    payload ->> '$.inspector_name' AS inspector_name,
    payload ->> '$.overall_result' AS overall_result,
    payload ->> ('$.findings.Severity[' || i || ']') AS severity,
    payload ->> ('$.findings.Description[' || i || ']') AS finding_description,
    payload ->> ('$.findings."Corrective Action"[' || i || ']') AS corrective_action,
    extract_ts
FROM (SELECT *, unnest(range(json_array_length(payload, '$.findings.Severity')::BIGINT)) AS i FROM payloads)
WHERE doc_type = 'INSPECTION'
    AND i < json_array_length(payload, '$.findings.Description')
    AND i < json_array_length(payload, '$.findings."Corrective Action"')
