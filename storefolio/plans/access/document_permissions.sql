-- The readers of each document.
-- uses: read_rights
SELECT file_id, coalesce(string_agg(user_email, ',' ORDER BY user_email), '') AS user_emails,
    count(user_email) AS reader_count
FROM (SELECT DISTINCT file_id FROM described_chunks WHERE file_id <> '') LEFT JOIN read_rights USING (file_id)
GROUP BY file_id
