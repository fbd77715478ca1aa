WITH projects AS {{project_dimension_refresh}}
SELECT site_id, project_name, 1 AS step, 'create' AS action, NULL::VARCHAR AS flow_id, NULL::VARCHAR AS detail
FROM projects
UNION ALL
SELECT p.site_id, project_name, 2, 'upload', NULL, max(folder || '/' || file_path)
FROM projects p JOIN {{dated_backup_files}} AS b ON b.site_id = p.site_id AND file_path = project_name || '.zip'
WHERE dataset = 'archives' AND size_bytes > 0
GROUP BY p.site_id, project_name
UNION ALL
SELECT site_id, project_name, 3, 'schedule', flow_id, cron_expression
FROM projects WHERE flow_id <> '' AND cron_expression <> ''
