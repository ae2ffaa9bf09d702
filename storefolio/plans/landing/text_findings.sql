-- The findings of each staged text, read as an inspection and as a shelf audit.
-- uses: text_lines
SELECT relative_path, form,
    (row_number() OVER (PARTITION BY relative_path, form ORDER BY start) - 1)::INT AS finding_index,
    nullif(regexp_extract(arg_min(line, line_number), '\[(.*)\]', 1), '') AS level,
    string_agg(line, ' ' ORDER BY line_number) FILTER (line_number > start AND NOT is_action) AS finding_description,
    nullif(trim(substr(string_agg(line, ' ' ORDER BY line_number) FILTER (is_action), 12), e' \t\r'),
        '') AS corrective_action
FROM (
    SELECT *, bool_or(form = 'INSPECTION' AND starts_with(folded, 'corrective:'))
        OVER (PARTITION BY relative_path, form, start ORDER BY line_number) AS is_action
    FROM (
        SELECT *, max(line_number) FILTER (regexp_full_match(folded, head))
            OVER (PARTITION BY relative_path, form ORDER BY line_number) AS start
        FROM text_lines, (VALUES
            ('INSPECTION', 'finding [0-9]+ -- \[.*\]'),
            ('PLANOGRAM', '[0-9]+\. \[.*\]')
        ) AS forms(form, head)
    )
    WHERE start IS NOT NULL
)
GROUP BY relative_path, form, start
