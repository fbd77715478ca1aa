SELECT site_id, project_name, count(*) AS requests, flow_id IS NOT NULL AS known, flow_id
FROM {{trimmed_requests}} AS asked
LEFT JOIN {{project_dimension_refresh}} AS projects USING (site_id, project_name)
WHERE list_name = 'run_request'
GROUP BY site_id, project_name, flow_id
