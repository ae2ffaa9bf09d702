-- The groups of each document's nearest folder with grants.
-- uses: described_chunks
SELECT file_id, unnest(list_distinct(granted_groups)) AS group_name, folder_path AS governing_folder
FROM (
    SELECT *
    FROM (
        SELECT file_id, arg_max(full_name, chunk_id) AS path
        FROM described_chunks
        WHERE file_id <> '' AND full_name IS NOT NULL
        GROUP BY ALL
    ) JOIN library_folders ON granted_groups IS NOT NULL AND starts_with(path, folder_path || '/')
    QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY length(folder_path) DESC) = 1
)
