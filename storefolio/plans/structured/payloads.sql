-- The extraction rows with their valid payload and its store.
SELECT *, replace(payload ->> '$.store_number', '#', '') AS store_number
FROM (SELECT *, CASE WHEN json_valid(extracted) THEN extracted END AS payload FROM doc_extract_raw)
