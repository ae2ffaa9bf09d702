-- The nearest chunks of each request.
-- uses: chunk_cosines
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, chunk_id)::INT AS hit_rank,
    score, chunk_id
FROM chunk_cosines JOIN usable_requests USING (request_id)
QUALIFY hit_rank <= max_hits
