SELECT r.site_id, exec_id, project_name, r.flow_id, status, start_time, end_time, reply_id
FROM {{parse_run_replies}} AS r JOIN scheduler_replies USING (reply_id)
WHERE exec_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.site_id, exec_id ORDER BY captured_at DESC, reply_id DESC, pos DESC) = 1
