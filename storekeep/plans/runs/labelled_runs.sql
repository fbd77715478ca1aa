SELECT *,
       CASE status WHEN 50 THEN 'succeeded' WHEN 30 THEN 'running' ELSE 'not_succeeded' END AS outcome,
       CASE status WHEN 10 THEN 'Ready' WHEN 20 THEN 'Preparing' WHEN 30 THEN 'Running' WHEN 40 THEN 'Paused'
                   WHEN 50 THEN 'Succeed' WHEN 55 THEN 'Killing' WHEN 60 THEN 'Killed' WHEN 70 THEN 'Failed'
                   WHEN 80 THEN 'Failed Finishing' WHEN 90 THEN 'Skipped' WHEN 100 THEN 'Disabled'
                   WHEN 110 THEN 'Queued' WHEN 120 THEN 'Failed, treated as success' WHEN 125 THEN 'Cancelled'
       END AS status_label
FROM execution_flows
