-- Audit scores per store against the chain.
-- uses: planogram_findings
WITH audits AS (
    SELECT DISTINCT file_id, store_number, overall_compliance,
        try_cast(trim(overall_compliance, ' %') AS DOUBLE) AS score
    FROM planogram_findings
    WHERE store_number IS NOT NULL AND regexp_full_match(trim(overall_compliance, ' '), '[0-9]+(\.[0-9]+)?%?')
        AND score <= 100
)
SELECT store_number, count(*) AS audits, avg(score) AS mean_compliance, min(score) AS worst_compliance,
    (SELECT avg(score) FROM audits) AS chain_mean, rank() OVER (ORDER BY round(avg(score), 6)) AS worst_rank
FROM audits
GROUP BY store_number
