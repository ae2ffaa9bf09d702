-- Each group's direct users.
SELECT group_name, login_name, nullif(lower(email), '') AS user_email
FROM (SELECT DISTINCT group_name FROM site_groups)
LEFT JOIN (
    SELECT DISTINCT group_name, member_name AS login_name FROM site_groups
    WHERE member_kind = 'user' AND member_name IS NOT NULL
) USING (group_name)
LEFT JOIN site_users USING (login_name)
