WITH marked AS (
    SELECT *, sum((status = 50)::INT) OVER (
                  PARTITION BY site_id, project_name, flow_id ORDER BY start_time DESC, exec_id DESC) AS successes_ahead
    FROM execution_flows WHERE status IN (50, 60, 70) AND start_time >= 0
)
SELECT first(exec_id ORDER BY start_time, exec_id) AS first_exec_id, site_id, project_name, flow_id,
       min(start_time) AS first_start,
       count(*) FILTER (status <> 50) AS failures,
       max(exec_id) FILTER (status = 50) AS recovery_exec_id,
       max(start_time) FILTER (status = 50) - first_start AS recovery_ms
FROM marked
GROUP BY site_id, project_name, flow_id, successes_ahead
HAVING failures > 0
