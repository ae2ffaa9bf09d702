-- Inspection and work-order measures per store.
-- uses: store_measures
SELECT store_number, finding_count, inspection_count, order_count, open_order_count
FROM store_measures
WHERE finding_count + order_count > 0
