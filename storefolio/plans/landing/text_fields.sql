-- For each staged text that is not blank, a map from lower-case label to the value on its first line.
-- uses: text_lines
SELECT relative_path, map_from_entries(list((label, value)) FILTER (label IS NOT NULL)) AS fields
FROM (
    SELECT relative_path,
        CASE WHEN contains(line, ':') THEN split_part(folded, ':', 1) END AS label,
        nullif(trim(substr(line, strpos(line, ':') + 1), e' \t\r'), '') AS value
    FROM text_lines
    QUALIFY row_number() OVER (PARTITION BY relative_path, label ORDER BY line_number) = 1
)
GROUP BY relative_path
