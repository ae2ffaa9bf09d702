-- The documents that each address may read.
-- uses: read_rights
SELECT user_email, count(is_listed) > 0 AS in_directory, count(file_id) AS readable_docs,
    count(*) FILTER (NOT through_group) AS direct_only_docs
FROM (SELECT DISTINCT lower(email) AS user_email, true AS is_listed FROM site_users WHERE email <> '')
FULL JOIN read_rights USING (user_email)
GROUP BY ALL
