SELECT site_id, run_day,
       count(*) FILTER (status = 50) AS succeeded,
       count(*) FILTER (status = 30) AS running,
       count(*) - succeeded - running AS not_succeeded,
       coalesce(string_agg(flow_id, chr(10) ORDER BY flow_id) FILTER (coalesce(status, 0) NOT IN (30, 50)), '')
           AS failed_flows,
       not_succeeded > 0 AS alert
FROM {{latest_run_per_flow}}
GROUP BY site_id, run_day
