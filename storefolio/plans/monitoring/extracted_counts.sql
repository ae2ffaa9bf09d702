-- Extraction rows per type.
SELECT doc_type, count(*) AS docs FROM doc_extract_raw GROUP BY ALL
