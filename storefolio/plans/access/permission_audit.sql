-- The governing folder of every folder.
SELECT f.folder_path, if(f.granted_groups IS NULL, 'inherited', 'unique') AS permission_state,
    g.folder_path AS governing_folder, coalesce(len(list_distinct(g.granted_groups)), 0) AS group_count
FROM library_folders f
LEFT JOIN (FROM library_folders WHERE granted_groups IS NOT NULL) g
    ON starts_with(f.folder_path || '/', g.folder_path || '/')
QUALIFY row_number() OVER (PARTITION BY f.folder_path ORDER BY length(g.folder_path) DESC) = 1
