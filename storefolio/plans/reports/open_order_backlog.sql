-- Open orders per store and category, as of 2026-02-15.
-- uses: maintenance_orders, calendar_days
SELECT store_number, category, count(*) AS open_orders, count(*) FILTER (priority = 'EMERGENCY') AS emergency_orders,
    min(day) AS oldest_opened, (DATE '2026-02-15' - min(day))::INT AS oldest_age_days
FROM maintenance_orders LEFT JOIN calendar_days ON date_opened = date_text
WHERE status = 'OPEN'
GROUP BY ALL
