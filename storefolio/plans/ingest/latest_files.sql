-- Each file's latest change, where that change leaves a file.
SELECT *
FROM library_changes
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY modified_at DESC, change_id DESC) = 1
    AND NOT is_deleted AND octet_length(content) > 0
