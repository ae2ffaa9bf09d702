-- Critical and major findings and coded violations beside open orders.
-- uses: findings_with_open_orders
SELECT * EXCLUDE (status)
FROM findings_with_open_orders
WHERE severity IN ('Critical', 'Major', 'Violation 3-501.16', 'Violation 4-601.11')
