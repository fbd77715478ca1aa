SELECT site_id, run_day, flow_id, exec_id, project_name, status, start_time,
       count(*) OVER (PARTITION BY site_id, run_day, flow_id) AS runs
FROM {{started_runs}}
QUALIFY row_number() OVER (PARTITION BY site_id, run_day, flow_id ORDER BY start_time DESC, exec_id DESC) = 1
