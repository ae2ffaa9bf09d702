-- One row per extracted incident.
-- uses: payloads
SELECT file_id, file_name, store_number,
    payload ->> '$.store_location' AS store_location,
    payload ->> '$.incident_date' AS incident_date,
    payload ->> '$.incident_type' AS incident_type,
    payload ->> '$.severity' AS severity,
    payload ->> '$.reported_by' AS reported_by,
    payload ->> '$.description' AS description,
    payload ->> '$.root_cause' AS root_cause,
    payload ->> '$.corrective_actions' AS corrective_actions,
    payload ->> '$.estimated_cost' AS estimated_cost,
    extract_ts
FROM payloads
WHERE doc_type = 'INCIDENT'
