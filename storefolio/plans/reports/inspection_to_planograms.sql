-- Inspection and shelf-audit measures per store.
-- uses: store_measures
SELECT store_number, finding_count, inspection_count, planogram_finding_count, non_compliant_count
FROM store_measures
WHERE finding_count + planogram_finding_count > 0
