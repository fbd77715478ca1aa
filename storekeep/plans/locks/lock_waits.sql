SELECT w.site_id, w.sampled_at, t.schema_name || '.' || t.table_name AS table_name,
       w.pid AS w_pid, w.usename AS w_user, w.current_query AS waiting_query,
       h.pid AS l_pid, h.usename AS l_user, h.current_query AS locking_query, w.pid = h.pid AS is_self
FROM (FROM lock_samples JOIN session_samples USING (site_id, sampled_at, pid) WHERE NOT granted) AS w
JOIN (FROM lock_samples JOIN session_samples USING (site_id, sampled_at, pid) WHERE granted) AS h
    USING (site_id, sampled_at, relation)
JOIN catalog_tables t ON t.table_id = relation
