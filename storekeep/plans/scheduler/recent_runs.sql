WITH flows AS (
    SELECT site_id, project_name, doc ->> '$.flows[0].flowId' AS flow_id
    FROM {{newest_project_replies}} AS newest
    SEMI JOIN (FROM {{trimmed_requests}} WHERE list_name = 'run_request') AS asked USING (site_id, project_name)
    WHERE kind = 'flows'
)
SELECT site_id, project_name,
       row_number() OVER (PARTITION BY site_id, project_name ORDER BY start_time DESC NULLS LAST, exec_id DESC)::INT
           AS run_rank,
       flow_id, exec_id, status, submit_user,
       strftime(epoch_ms(submit_time), '%Y-%m-%d %H:%M:%S') AS submit_time,
       strftime(epoch_ms(start_time), '%Y-%m-%d %H:%M:%S') AS start_time,
       CASE end_time WHEN -1 THEN '-1' ELSE strftime(epoch_ms(end_time), '%Y-%m-%d %H:%M:%S') END AS end_time
FROM flows JOIN execution_flows USING (site_id, project_name, flow_id)
QUALIFY run_rank <= 5
