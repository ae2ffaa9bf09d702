-- The users that each group reaches, found by walking every path that repeats no group.
WITH RECURSIVE walks(group_name, path) AS (
    SELECT DISTINCT group_name, [group_name] FROM site_groups
    UNION
    SELECT w.group_name, list_append(path, member_name)
    FROM walks w JOIN site_groups s ON s.group_name = path[-1]
    WHERE member_kind = 'group' AND NOT list_contains(path, member_name)
)
SELECT w.group_name, member_name AS login_name, nullif(lower(email), '') AS user_email,
    (min(len(path)) - 1)::INT AS depth
FROM walks w JOIN site_groups s ON s.group_name = path[-1] LEFT JOIN site_users u ON u.login_name = member_name
WHERE member_kind = 'user' AND member_name IS NOT NULL
GROUP BY ALL
