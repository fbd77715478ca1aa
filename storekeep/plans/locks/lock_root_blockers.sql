SELECT site_id, sampled_at, holder AS root_pid, count(*) FILTER (depth = 1) AS direct_waiters,
       count(*) AS total_waiters, max(depth) AS max_depth
FROM {{wait_chains}} AS c
ANTI JOIN (SELECT site_id, sampled_at, waiter AS holder FROM {{session_waits}}) AS w USING (site_id, sampled_at, holder)
GROUP BY ALL
