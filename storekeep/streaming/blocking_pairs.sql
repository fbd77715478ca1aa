SELECT p.site_id, p.sampled_at, waiter AS w_pid, holder AS l_pid, w.usename AS w_user, h.usename AS l_user,
       h.current_query AS locking_query
FROM {{session_waits}} AS p
JOIN session_samples w ON w.site_id = p.site_id AND w.sampled_at = p.sampled_at AND w.pid = waiter
JOIN session_samples h ON h.site_id = p.site_id AND h.sampled_at = p.sampled_at AND h.pid = holder
