-- The cosine of every chunks request and every chunk, where both embeddings are usable.
-- uses: chunk_entries, usable_requests
WITH vectors AS (
    SELECT request_id, chunk_id, embedding::DOUBLE[] AS embedding
    FROM (
        SELECT request_id, embedding FROM usable_requests WHERE service_name = 'chunks'
        UNION ALL BY NAME SELECT chunk_id, embedding FROM chunk_entries
    )
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0
)
SELECT asked.request_id, held.chunk_id, list_cosine_similarity(asked.embedding, held.embedding) AS score
FROM vectors asked JOIN vectors held ON len(asked.embedding) = len(held.embedding)
WHERE asked.request_id IS NOT NULL AND held.chunk_id IS NOT NULL
