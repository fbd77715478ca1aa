SELECT exec_id, job_id, log_text FROM job_logs
WHERE log_text IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY exec_id, job_id ORDER BY fetched_at DESC, log_text DESC) = 1
