-- The rows of the work-order listing.
-- uses: maintenance_orders
SELECT wo_number, store_number, category, priority, status FROM maintenance_orders
