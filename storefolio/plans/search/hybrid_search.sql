-- The best findings of each request by both rankings, fused.
-- uses: keyword_ranking, vector_ranking
SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, entry_id)::INT AS hit_rank,
    score, findings_entries.* EXCLUDE (tokens, entry_id)
FROM (
    SELECT request_id, max_hits, entry_id, sum(1 / (60 + hit_rank)) AS score
    FROM (FROM keyword_ranking UNION ALL FROM vector_ranking)
    WHERE hit_rank <= 100
    GROUP BY ALL
) JOIN findings_entries USING (entry_id)
QUALIFY hit_rank <= max_hits
