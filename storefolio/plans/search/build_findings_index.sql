-- The vocabulary of the findings.
-- uses: findings_entries
SELECT token, count(DISTINCT entry_id) AS entry_count, count(*) AS occurrences
FROM (SELECT entry_id, unnest(tokens) AS token FROM findings_entries)
GROUP BY ALL
