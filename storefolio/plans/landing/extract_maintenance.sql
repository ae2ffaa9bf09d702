-- The fields of the waiting work orders.
-- uses: waiting_texts
SELECT file_id, failed, pieces[1] AS wo_number, store_number, store_location,
    fields['date opened'] AS date_opened, fields['date closed'] AS date_closed,
    nullif(trim(substr(list_filter(pieces, lambda p: p ILIKE 'priority:%')[1], 10), e' \t\r'), '') AS priority,
    fields['category'] AS category, fields['equipment'] AS equipment,
    sections['problem description'] AS description, sections['resolution'] AS resolution, sections['cost'] AS cost,
    nullif(trim(substr(list_filter(pieces, lambda p: p ILIKE 'status:%')[1], 8), e' \t\r'), '') AS status
FROM waiting_texts
LEFT JOIN (
    SELECT relative_path,
        list_transform(string_split(arg_min(line, line_number), '|'), lambda p: trim(p, e' \t\r')) AS pieces
    FROM text_lines
    WHERE starts_with(folded, 'wo-')
    GROUP BY relative_path
) USING (relative_path)
WHERE form = 'MAINTENANCE'
