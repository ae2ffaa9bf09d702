-- One row per extracted work order.
-- uses: payloads
SELECT file_id, file_name,
    payload ->> '$.wo_number' AS wo_number,
    store_number,
    payload ->> '$.store_location' AS store_location,
    payload ->> '$.date_opened' AS date_opened,
    payload ->> '$.date_closed' AS date_closed,
    payload ->> '$.priority' AS priority,
    payload ->> '$.category' AS category,
    payload ->> '$.equipment' AS equipment,
    payload ->> '$.description' AS problem_description,
    payload ->> '$.resolution' AS resolution,
    payload ->> '$.cost' AS cost,
    payload ->> '$.status' AS status,
    extract_ts
FROM payloads
WHERE doc_type = 'MAINTENANCE'
