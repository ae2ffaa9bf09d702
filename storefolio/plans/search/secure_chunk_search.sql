-- The best chunks that each request's user may read, by both rankings, fused.
-- uses: chunk_cosines, chunk_token_weights, read_rights
WITH allowed AS (
    SELECT request_id, chunk_id
    FROM usable_requests JOIN read_rights ON filter_value = user_email JOIN chunk_entries USING (file_id)
    WHERE service_name = 'chunks'
), scores AS (
    SELECT 'vector' AS method, request_id, chunk_id, score FROM chunk_cosines
    UNION ALL
    SELECT 'keyword', request_id, chunk_id, sum(weight)
    FROM (SELECT request_id, unnest(list_distinct(words)) AS token FROM usable_requests)
    JOIN chunk_token_weights USING (token)
    GROUP BY ALL
), fused AS (
    SELECT request_id, chunk_id, sum(1 / (60 + place)) AS score
    FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id, method ORDER BY round(score, 6) DESC, chunk_id) AS place
        FROM scores JOIN allowed USING (request_id, chunk_id)
    )
    WHERE place <= 100
    GROUP BY ALL
)
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, chunk_id)::INT AS hit_rank,
    score, chunk_id, full_name, chunk
FROM fused JOIN chunk_entries USING (chunk_id) JOIN usable_requests USING (request_id)
QUALIFY hit_rank <= max_hits
