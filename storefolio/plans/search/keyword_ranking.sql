-- All BM25 candidates of each findings request, ranked.
-- uses: findings_in_scope, build_findings_index
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, entry_id)::INT AS hit_rank
FROM findings_in_scope JOIN (
    SELECT request_id, entry_id,
        sum(ln(1 + (n - entry_count + 0.5) / (entry_count + 0.5))
            * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / mean_size))) AS score
    FROM (
        SELECT entry_id, size, token, count(*) AS tf
        FROM (SELECT entry_id, len(tokens) AS size, unnest(tokens) AS token FROM findings_entries)
        GROUP BY ALL
    )
    JOIN build_findings_index USING (token)
    JOIN (SELECT request_id, unnest(list_distinct(words)) AS token FROM usable_requests) USING (token),
    (SELECT count(*) AS n, avg(len(tokens)) AS mean_size FROM findings_entries)
    GROUP BY ALL
) USING (request_id, entry_id)
