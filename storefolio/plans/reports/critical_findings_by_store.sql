-- Critical and major findings of each store that has any.
-- uses: inspection_findings
SELECT store_number, count(*) FILTER (severity IN ('Critical', 'Major')) AS critical_findings
FROM inspection_findings
GROUP BY ALL
HAVING critical_findings > 0
