-- Every element of every findings array.
-- uses: payloads
SELECT file_id, doc_type, array_name, i::INT AS element_index, elements ->> i AS element_value
FROM (
    SELECT *, unnest(range(json_array_length(elements)::BIGINT)) AS i
    FROM (
        SELECT file_id, doc_type, unnest(json_keys(payload, '$.findings')) AS array_name,
            unnest(json_extract(payload, '$.findings.*')) AS elements
        FROM payloads
    )
)
