-- The trimmed, non-blank lines of every staged text, also with ASCII letters in lower case.
SELECT relative_path, line_number, line,
    translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
FROM (
    SELECT relative_path, generate_subscripts(lines, 1) AS line_number, trim(unnest(lines), e' \t\r') AS line
    FROM (SELECT relative_path, string_split(text, e'\n') AS lines FROM staged_files)
)
WHERE line <> ''
