-- Classification rows per type.
SELECT doc_type, count(*) AS docs FROM doc_classify_raw GROUP BY ALL
