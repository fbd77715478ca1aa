SELECT site_id, kind, captured_at, reply_id, pos, project ->> 'projectName' AS project_name,
       (project ->> 'projectId')::BIGINT AS project_id,
       NULL::VARCHAR AS flow_id, NULL::VARCHAR AS cron_expression, NULL::VARCHAR[] AS job_ids
FROM (
    SELECT * EXCLUDE (project_name), unnest(doc -> '$.projects[*]') AS project,
           generate_subscripts(doc -> '$.projects[*]', 1)::INT - 1 AS pos
    FROM {{json_replies}} WHERE kind = 'projects'
)
WHERE project_name IS NOT NULL
UNION ALL
SELECT site_id, kind, captured_at, reply_id, 0, project_name, NULL,
       CASE kind WHEN 'flows' THEN doc ->> '$.flows[0].flowId' END,
       CASE kind WHEN 'schedule' THEN doc ->> '$.schedule.cronExpression' END,
       CASE WHEN kind = 'graph' AND json_type(doc, '$.nodes') = 'ARRAY'
            THEN list_filter(doc ->> '$.nodes[*].id', lambda id: id IS NOT NULL) END
FROM {{json_replies}} WHERE kind IN ('flows', 'schedule', 'graph') AND project_name IS NOT NULL
