SELECT p.site_id, project_name,
       CASE WHEN bool_or(folder = '20240331' AND size_bytes > 0) THEN 'ok'
            WHEN bool_or(folder = '20240331') THEN 'empty' ELSE 'missing' END AS state,
       count(DISTINCT folder) FILTER (size_bytes > 0) AS good_copies,
       max(folder_day) FILTER (size_bytes > 0) AS last_good_day,
       (DATE '2024-03-31' - last_good_day)::INT AS age_days
FROM {{project_dimension_refresh}} AS p
LEFT JOIN (FROM {{dated_backup_files}} WHERE dataset = 'archives' AND folder_day <= DATE '2024-03-31') AS b
    ON b.site_id = p.site_id AND file_path = project_name || '.zip'
GROUP BY p.site_id, project_name
