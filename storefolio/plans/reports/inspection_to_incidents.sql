-- Inspection measures and incidents per store.
-- uses: store_measures
SELECT store_number, finding_count, inspection_count, incident_count
FROM store_measures
WHERE finding_count + incident_count > 0
