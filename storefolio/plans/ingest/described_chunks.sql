-- The chunks with the id and the path from their metadata.
SELECT *, parsed ->> '$.id' AS file_id, parsed ->> '$.fullName' AS full_name
FROM (SELECT *, CASE WHEN json_valid(metadata) THEN metadata END AS parsed FROM docs_chunks)
