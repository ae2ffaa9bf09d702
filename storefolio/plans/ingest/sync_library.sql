-- The registry after the changes. A pair that earns several actions gets the first in the list below.
-- uses: file_registry
SELECT doc_id, sha256, ['unchanged', 'updated', 'inserted', 'kept'][min(action)] AS sync_action
FROM (
    SELECT doc_id, sha256, 4 AS action
    FROM file_hashes
    WHERE split_part(doc_id, '-', 1) NOT IN (SELECT file_id FROM library_changes)
    UNION ALL
    SELECT doc_id, sha256,
        CASE WHEN EXISTS (FROM file_hashes h WHERE h.doc_id = r.doc_id AND h.sha256 = r.sha256) THEN 1
            WHEN file_id IN (SELECT split_part(doc_id, '-', 1) FROM file_hashes) THEN 2
            ELSE 3 END
    FROM file_registry r
)
GROUP BY doc_id, sha256
