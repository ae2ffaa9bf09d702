-- Repair costs and incident losses per store.
-- uses: maintenance_orders, incident_reports
SELECT store_number,
    coalesce(sum(amount) FILTER (is_repair), 0)::DECIMAL(28, 2) AS repair_cost,
    coalesce(sum(amount) FILTER (NOT is_repair), 0)::DECIMAL(28, 2) AS incident_cost,
    count(amount) AS priced_items, count(*) - count(amount) AS unpriced_items
FROM (
    SELECT *, try_cast(replace(regexp_extract(cost, '\$([0-9]+(,[0-9]{3})*(\.[0-9]+)?)', 1), ',', '') AS DECIMAL(14,
        2)) AS amount
    FROM (
        SELECT true AS is_repair, file_id, store_number, cost FROM maintenance_orders
        UNION SELECT false, file_id, store_number, estimated_cost FROM incident_reports
    )
)
GROUP BY ALL
