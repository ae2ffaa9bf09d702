-- Critical and major findings beside open orders.
-- uses: findings_with_open_orders
SELECT * FROM findings_with_open_orders WHERE severity IN ('Critical', 'Major')
