SELECT site_id, project_name, flow_id, count(DISTINCT exec_id) AS runs,
       count(DISTINCT exec_id) FILTER (job_id IS NOT NULL) AS logged_runs,
       count(DISTINCT (exec_id, job_id)) FILTER (job_id IS NOT NULL) AS logged_jobs
FROM execution_flows LEFT JOIN job_logs USING (exec_id)
WHERE status = 70
GROUP BY ALL
