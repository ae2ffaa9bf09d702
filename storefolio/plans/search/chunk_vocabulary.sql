-- The vocabulary of the chunks.
-- uses: chunk_entries
SELECT token, count(DISTINCT chunk_id) AS entry_count, count(*) AS occurrences
FROM (SELECT chunk_id, unnest(tokens) AS token FROM chunk_entries)
GROUP BY ALL
