WITH todays AS (
    SELECT * FROM {{json_replies}} WHERE captured_at::DATE = DATE '2024-03-31'
), mentions AS (
    SELECT site_id, captured_at, reply_id, unnest(doc -> '$.projects[*]') AS project,
           generate_subscripts(doc -> '$.projects[*]', 1) AS pos
    FROM todays WHERE kind = 'projects'
), listed AS (
    SELECT site_id, project ->> 'projectName' AS project_name,
           last(project ->> 'projectId' ORDER BY captured_at, reply_id, pos) AS project_id
    FROM mentions WHERE project_name IS NOT NULL GROUP BY site_id, project_name
), details AS (
    SELECT site_id, project_name,
           last(doc ->> '$.flows[0].flowId' ORDER BY captured_at, reply_id) FILTER (kind = 'flows') AS flow_id,
           last(doc ->> '$.schedule.cronExpression' ORDER BY captured_at, reply_id) FILTER (kind = 'schedule') AS cron
    FROM todays GROUP BY site_id, project_name
), described AS (
    SELECT site_id, project_name, last(project_desc ORDER BY captured_at, reply_id) AS project_desc
    FROM {{extract_project_description}} WHERE captured_at::DATE = DATE '2024-03-31' GROUP BY ALL
)
SELECT site_id, project_name, coalesce(project_id, '') AS project_id, coalesce(project_desc, '') AS project_desc,
       coalesce(flow_id, '') AS flow_id, coalesce(cron, '') AS cron_expression
FROM listed LEFT JOIN details USING (site_id, project_name) LEFT JOIN described USING (site_id, project_name)
