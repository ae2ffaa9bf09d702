-- Work orders per store, category, priority and status.
-- uses: maintenance_orders
SELECT store_number, category, priority, status, count(*) AS orders FROM maintenance_orders GROUP BY ALL
