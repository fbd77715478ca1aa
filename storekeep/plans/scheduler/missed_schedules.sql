SELECT site_id, run_day, flow_id, count(exec_id) AS runs,
       CASE WHEN runs = 0 THEN 'missed' WHEN bool_or(status = 50) THEN 'succeeded' ELSE 'not_succeeded' END AS outcome
FROM {{next_day_flows}} AS due
LEFT JOIN {{started_runs}} AS ran USING (site_id, run_day, flow_id)
WHERE run_day <= DATE '2024-03-31'
GROUP BY site_id, run_day, flow_id
