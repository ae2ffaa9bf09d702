-- All candidates of each findings request by the cosine of hashed token counts, ranked.
-- uses: findings_in_scope
WITH vectors AS (
    SELECT *, n / sqrt(sum(n * n) OVER (PARTITION BY request_id, entry_id)) AS weight
    FROM (
        SELECT request_id, entry_id, md5(token)[:2] AS axis, count(*) AS n
        FROM (
            SELECT request_id, unnest(words) AS token FROM usable_requests WHERE service_name = 'findings'
            UNION ALL BY NAME SELECT entry_id, unnest(tokens) AS token FROM findings_entries
        )
        GROUP BY ALL
    )
)
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY round(score, 6) DESC, entry_id)::INT AS hit_rank
FROM findings_in_scope JOIN (
    SELECT asked.request_id, held.entry_id, sum(asked.weight * held.weight) AS score
    FROM vectors asked JOIN vectors held USING (axis)
    WHERE asked.request_id IS NOT NULL AND held.entry_id IS NOT NULL
    GROUP BY ALL
) USING (request_id, entry_id)
