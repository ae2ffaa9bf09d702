-- The best findings of each request by vectors.
-- uses: vector_ranking
SELECT request_id, hit_rank, score, findings_entries.* EXCLUDE (tokens, entry_id)
FROM vector_ranking JOIN findings_entries USING (entry_id)
WHERE hit_rank <= max_hits
