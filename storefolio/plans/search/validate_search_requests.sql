-- The parts of each usable request.
SELECT request_id, is_valid,
    CASE WHEN is_valid THEN parsed ->> '$.query' END AS query_text,
    CASE WHEN is_valid THEN try_cast(parsed ->> '$.limit' AS INT) END AS max_hits,
    CASE WHEN is_valid THEN attribute END AS filter_attribute,
    CASE WHEN NOT is_valid THEN NULL
        WHEN attribute = 'store_number' THEN replace(wanted ->> '$', '#', '')
        WHEN attribute = 'user_emails' THEN lower(wanted ->> '$')
        ELSE wanted ->> '$' END AS filter_value
FROM (
    SELECT *,
        json_keys(json_extract(parsed, '$.filter.*')[1])[1] AS attribute,
        json_extract(parsed, '$.filter.*.*')[1] AS wanted,
        coalesce(
            json_type(parsed, '$.query') = 'VARCHAR'
            AND json_type(parsed, '$.limit') IN ('BIGINT', 'UBIGINT')
            AND try_cast(parsed ->> '$.limit' AS INT) BETWEEN 1 AND 1000
            AND json_array_length(parsed, '$.columns') > 0
            AND list_bool_and(list_transform(parsed ->> '$.columns[*]',
                lambda c: coalesce(list_contains(offered, c), false)))
            AND (coalesce(json_type(parsed, '$.filter'), 'NULL') = 'NULL' OR (
                json_keys(parsed, '$.filter') = [filter_operator] AND len(json_extract(parsed, '$.filter.*.*')) = 1
                AND list_contains(attributes, attribute) AND json_type(wanted) = 'VARCHAR'
            )),
            false
        ) AS is_valid
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS parsed FROM search_requests)
    LEFT JOIN (VALUES
        ('findings', ['store_number', 'doc_type', 'severity', 'search_text', 'file_name', 'event_date'],
            '@eq', ['store_number', 'doc_type', 'severity']),
        ('chunks', ['full_name', 'chunk'], '@contains', ['user_emails'])
    ) AS services(service_name, offered, filter_operator, attributes) USING (service_name)
)
