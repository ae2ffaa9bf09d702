-- The BM25 weight of every token in every chunk.
-- uses: chunk_entries
SELECT chunk_id, token, ln(1 + (n - df + 0.5) / (df + 0.5))
    * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * size / mean_size)) AS weight
FROM (
    SELECT chunk_id, size, token, count(*) AS tf, count(*) OVER (PARTITION BY token) AS df
    FROM (SELECT chunk_id, len(tokens) AS size, unnest(tokens) AS token FROM chunk_entries)
    GROUP BY chunk_id, size, token
), (SELECT count(*) AS n, avg(len(tokens)) AS mean_size FROM chunk_entries)
