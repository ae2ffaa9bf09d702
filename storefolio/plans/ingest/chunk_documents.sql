-- Passages of 1000 code points that overlap by 200.
SELECT relative_path, (start // 800)::INT AS chunk_index, start::INT AS start_offset,
    substr(text, start + 1, 1000) AS chunk
FROM (SELECT *, unnest(range(0, length(text), 800)) AS start FROM staged_files)
WHERE start = 0 OR start + 200 < length(text)
