-- For each staged text and form, a map from lower-case heading to the text under its first occurrence.
-- uses: text_lines
SELECT relative_path, form, map_from_entries(list((heading, body))) AS sections
FROM (
    SELECT relative_path, form, start, arg_min(folded, line_number) AS heading,
        string_agg(line, ' ' ORDER BY line_number) FILTER (line_number > start) AS body
    FROM (
        SELECT *, max(line_number) FILTER (list_contains(headings, folded))
            OVER (PARTITION BY relative_path, form ORDER BY line_number) AS start
        FROM text_lines, (VALUES
            ('follow-up', ['root cause', 'corrective actions']),
            ('MAINTENANCE', ['problem description', 'resolution', 'cost']),
            ('INCIDENT', ['incident description', 'root cause', 'corrective actions'])
        ) AS forms(form, headings)
    )
    WHERE start IS NOT NULL
    GROUP BY relative_path, form, start
    QUALIFY row_number() OVER (PARTITION BY relative_path, form, heading ORDER BY start) = 1
)
GROUP BY relative_path, form
