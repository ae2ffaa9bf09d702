-- Work-order measures and incidents per store.
-- uses: store_measures
SELECT store_number, order_count, open_order_count, incident_count
FROM store_measures
WHERE order_count + incident_count > 0
