WITH files AS (
    SELECT site_id, dataset, folder, file_path, max(size_bytes) AS size FROM backup_files GROUP BY ALL
), ranks AS (
    SELECT DISTINCT site_id, dataset, folder,
           dense_rank() OVER (PARTITION BY site_id, dataset ORDER BY folder_day DESC) AS age_rank
    FROM {{dated_backup_files}}
)
SELECT site_id, dataset, folder,
       CASE WHEN age_rank <= 30 THEN 'keep' WHEN age_rank > 30 THEN 'expire' ELSE 'ignore' END AS action,
       count(file_path) AS files, coalesce(sum(size) FILTER (file_path IS NOT NULL), 0)::BIGINT AS total_bytes
FROM files LEFT JOIN ranks USING (site_id, dataset, folder)
GROUP BY ALL
