-- Each text without what occurred before: runs of lines with three lines or four words, shorter lines that the corpus
-- holds five times, and runs of sentences with fifty words.
WITH lines AS (
    SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
        (generate_subscripts(string_split(text, chr(10)), 1) - 1)::INT AS number,
        len(string_split(text, chr(10))) AS n_lines
    FROM documents
), filled AS (
    SELECT doc_id, number, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
        coalesce(lead(number) OVER (PARTITION BY doc_id ORDER BY number), n_lines) AS stop
    FROM lines
    WHERE content <> ''
), runs AS (
    SELECT doc_id, number, list(content) OVER run AS contents, max(stop) OVER run AS stop
    FROM filled, range(3) lengths(further)
    WINDOW run AS (PARTITION BY doc_id, further ORDER BY number ROWS BETWEEN CURRENT ROW AND further FOLLOWING)
), pieces AS (
    SELECT doc_id, number, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
    FROM (
        SELECT doc_id, number,
            string_split(regexp_replace(line, '([.!?][\x20\x09-\x0D]+)', '\1' || chr(10), 'g'), chr(10)) AS parts
        FROM lines
    )
), sentences AS (
    SELECT doc_id, number, place, trim(piece, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content,
        len(regexp_extract_all(piece, '[^\x20\x09-\x0D]+')) AS n_words,
        row_number() OVER (PARTITION BY doc_id ORDER BY number, place) AS ordinal
    FROM pieces
    WHERE content <> ''
), windows AS (
    SELECT DISTINCT doc_id, ordinal AS opening, lead(ordinal, 49) OVER (PARTITION BY doc_id ORDER BY ordinal) AS closing
    FROM (SELECT doc_id, ordinal, unnest(range(n_words)) FROM sentences)
), passages AS (
    SELECT doc_id, opening, closing, string_agg(content, chr(10) ORDER BY ordinal) AS contents
    FROM (SELECT *, unnest(range(opening, closing + 1)) AS ordinal FROM windows) JOIN sentences USING (doc_id, ordinal)
    GROUP BY doc_id, opening, closing
), repeated AS (
    SELECT DISTINCT doc_id, unnest(range(opening, closing + 1)) AS ordinal, true AS is_repeated
    FROM (FROM passages QUALIFY rank() OVER (PARTITION BY contents ORDER BY doc_id, opening) > 1)
), judged AS (
    SELECT doc_id, number, place, is_repeated FROM sentences LEFT JOIN repeated USING (doc_id, ordinal)
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(number, stop)) AS number, true AS is_removed
    FROM (
        SELECT doc_id, number, stop FROM runs
        WHERE len(contents) = 3 OR len(regexp_extract_all(array_to_string(contents, ' '), '[^\x20\x09-\x0D]+')) >= 4
        QUALIFY rank() OVER (PARTITION BY contents ORDER BY doc_id, number) > 1
        UNION ALL
        SELECT doc_id, number, stop FROM filled
        QUALIFY count(*) OVER (PARTITION BY content) >= 5
            AND rank() OVER (PARTITION BY content ORDER BY doc_id, number) > 1
        UNION ALL
        SELECT doc_id, number, stop
        FROM filled ANTI JOIN (FROM judged WHERE is_repeated IS NULL) USING (doc_id, number)
    )
), trimmed AS (
    SELECT doc_id, number, string_agg(piece, '' ORDER BY place) FILTER (is_repeated IS NULL) AS line
    FROM pieces LEFT JOIN judged USING (doc_id, number, place)
    GROUP BY doc_id, number
), shortened AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (is_removed IS NULL), '') AS text,
        list(number ORDER BY number) FILTER (is_removed) AS numbers
    FROM trimmed LEFT JOIN removed USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, shortened.text, coalesce(array_to_string(numbers, ','), '') AS removed_lines,
    coalesce(len(numbers), 0) AS n_removed_lines
FROM documents LEFT JOIN shortened USING (doc_id)
