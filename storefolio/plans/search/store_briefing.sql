-- Each store's measures and its three best passages on refrigeration issues.
-- uses: store_measures, chunk_token_weights
SELECT store_measures.*, passages[1] AS passage_1, passages[2] AS passage_2, passages[3] AS passage_3
FROM store_measures LEFT JOIN (
    SELECT library_name, list(chunk ORDER BY round(score, 6) DESC, chunk_id) AS passages
    FROM (
        SELECT chunk_id, sum(weight) AS score FROM chunk_token_weights
        WHERE token IN ('refrigeration', 'issues') GROUP BY ALL
    )
    JOIN chunk_entries USING (chunk_id)
    GROUP BY ALL
) ON library_name = 'store-' || store_number
