-- Every document beside every address that may read it, and whether a group gives that right.
-- uses: document_groups, nested_group_members
SELECT file_id, user_email, bool_or(through_group) AS through_group
FROM (
    SELECT file_id, user_email, true AS through_group FROM document_groups JOIN nested_group_members USING (group_name)
    UNION ALL
    SELECT file_id, lower(user_email), false FROM docs_perms SEMI JOIN described_chunks USING (file_id)
)
WHERE user_email <> '' AND file_id <> ''
GROUP BY ALL
