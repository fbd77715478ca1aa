SELECT site_id, sampled_at, l_pid AS pid, l_user AS usename, locking_query AS current_query,
       count(DISTINCT w_pid) AS waiters, bool_and(is_self) AS only_self,
       count(*) OVER (PARTITION BY site_id, sampled_at) AS blockers
FROM {{lock_waits}}
GROUP BY site_id, sampled_at, l_pid, l_user, locking_query
