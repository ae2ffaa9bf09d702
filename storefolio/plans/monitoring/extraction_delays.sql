-- The seconds that each document waited for extraction; what the percentiles describe.
SELECT e.doc_type, (epoch_us(min(extract_ts)) - epoch_us(min(classify_ts))) / 1e6 AS seconds
FROM doc_extract_raw e JOIN doc_classify_raw USING (file_id)
GROUP BY file_id, e.doc_type
