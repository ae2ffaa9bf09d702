-- Hashed token counts of every staged text that the hashing model accepts.
SELECT relative_path, model_output, model_output IS NULL AS failed
FROM staged_files LEFT JOIN (
    SELECT relative_path, string_agg(axis || ':' || n, ',' ORDER BY axis) AS model_output
    FROM (
        SELECT relative_path, ('0x' || md5(token)[:2])::INT AS axis, count(*) AS n
        FROM (
            SELECT relative_path, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}]+')) AS token
            FROM staged_files
            WHERE length(text) <= 5000
        )
        GROUP BY ALL
    )
    GROUP BY ALL
) USING (relative_path)
