-- The rows of each structured table per file and store.
-- uses: structured_rows
SELECT table_name, file_id, store_number, count(*) AS row_count FROM structured_rows GROUP BY ALL
