-- Each document's basic measures and the verdict of the default rules.
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), repeated_windows AS (
    SELECT doc_id, start
    FROM (
        SELECT doc_id, unnest(range(len(words) - 4)) AS start,
            unnest(list_transform(range(len(words) - 4), lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS phrase
        FROM split
    )
    QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n_repeated FROM repeated_windows, range(5) steps(step) GROUP BY ALL
), measured AS (
    SELECT doc_id, len(words) AS n_words, length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        coalesce(n_repeated, 0) AS n_repeat_words, len(lines) AS n_lines,
        len(regexp_extract_all(body, '\p{Lu}\p{Lu}[^\x20\x09-\x0D]*')) AS n_shouted,
        len(regexp_extract_all(body, '[0-9]')) AS n_digits
    FROM split LEFT JOIN repeats USING (doc_id)
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed,
    NOT (
        base_failed OR (n_dup_lines >= 3 AND 100 * n_dup_lines > 50 * n_lines) OR 100 * n_symbols > 20 * n_words
        OR word_chars NOT BETWEEN 2 * n_words AND 20 * n_words OR 100 * n_shouted > 50 * n_words
        OR 100 * n_digits > 60 * word_chars
    ) AS kept
FROM measured
