WITH files AS (
    SELECT site_id, folder, file_path, max(size_bytes) AS size
    FROM {{dated_backup_files}} WHERE dataset = 'archives' GROUP BY ALL
), steps AS (
    SELECT site_id, folder, lag(folder) OVER (PARTITION BY site_id ORDER BY folder) AS previous_folder
    FROM files GROUP BY site_id, folder QUALIFY previous_folder IS NOT NULL
), newer AS (
    SELECT steps.*, file_path, size AS new_size, true AS in_new FROM steps JOIN files USING (site_id, folder)
), older AS (
    SELECT steps.*, file_path, size AS old_size, true AS in_old
    FROM steps JOIN files ON files.site_id = steps.site_id AND files.folder = previous_folder
)
SELECT site_id, folder, file_path, previous_folder,
       CASE WHEN in_old IS NULL THEN 'added' WHEN in_new IS NULL THEN 'removed'
            WHEN old_size <> new_size THEN 'resized' END AS difference,
       old_size, new_size
FROM newer FULL JOIN older USING (site_id, folder, previous_folder, file_path)
WHERE file_path IS NOT NULL AND difference IS NOT NULL
