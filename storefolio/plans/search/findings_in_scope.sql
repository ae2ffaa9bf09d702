-- Each findings request beside every entry that its filter admits.
-- uses: usable_requests, findings_entries
SELECT request_id, max_hits, entry_id
FROM usable_requests, findings_entries
WHERE service_name = 'findings' AND (filter_attribute IS NULL OR filter_value = CASE filter_attribute
    WHEN 'store_number' THEN store_number WHEN 'doc_type' THEN doc_type WHEN 'severity' THEN severity END)
