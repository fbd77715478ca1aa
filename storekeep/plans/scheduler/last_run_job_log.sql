WITH asked AS (
    SELECT DISTINCT site_id, project_name, job_id FROM {{trimmed_requests}}
    WHERE list_name = 'log_request' AND job_id IS NOT NULL
), facts AS (
    SELECT site_id, project_name,
           max(doc ->> '$.flows[0].flowId') FILTER (kind = 'flows') AS flow_id,
           max(doc ->> '$.nodes[*].id') FILTER (kind = 'graph') AS job_ids
    FROM {{newest_project_replies}} GROUP BY site_id, project_name
), last_runs AS (
    SELECT site_id, project_name, flow_id, last(exec_id ORDER BY start_time NULLS FIRST, exec_id) AS exec_id
    FROM execution_flows GROUP BY ALL
)
SELECT site_id, project_name, job_id,
       CASE WHEN flow_id IS NULL THEN 'no_flow'
            WHEN list_contains(job_ids, job_id) IS NOT TRUE THEN 'unknown_job'
            WHEN exec_id IS NULL THEN 'no_run'
            WHEN log_text IS NULL THEN 'no_log'
            ELSE 'ok' END AS outcome,
       flow_id,
       CASE WHEN outcome IN ('no_log', 'ok') THEN exec_id END AS exec_id,
       CASE WHEN outcome = 'ok' THEN log_text END AS log_text
FROM asked
LEFT JOIN facts USING (site_id, project_name)
LEFT JOIN last_runs USING (site_id, project_name, flow_id)
LEFT JOIN {{final_logs}} AS logs USING (exec_id, job_id)
