-- Failures, unusable payloads and lost findings per type and model version.
-- uses: payloads
SELECT doc_type, model_version, count(*) AS row_count, count(extract_error) AS error_rows,
    count(*) FILTER (json_type(payload) IS DISTINCT FROM 'OBJECT') AS unusable_rows,
    count(*) - count(store_number) AS storeless_rows,
    coalesce(sum(list_max(lengths) - list_min(lengths)), 0)::BIGINT AS lost_findings
FROM (
    SELECT *, list_transform(
        CASE doc_type WHEN 'INSPECTION' THEN ['Severity', 'Description', 'Corrective Action']
            WHEN 'PLANOGRAM' THEN ['Status', 'Description'] END,
        lambda member: coalesce(json_array_length(payload, '$.findings."' || member || '"'), 0)
    ) AS lengths
    FROM payloads
)
GROUP BY ALL
