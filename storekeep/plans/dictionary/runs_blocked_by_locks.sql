SELECT exec_id, table_name, site_id, project_name, count(DISTINCT sampled_at) AS waits,
       min(sampled_at) AS first_wait, max(sampled_at) AS last_wait
FROM {{table_loaders}} AS loaders
JOIN catalog_tables USING (site_id, table_name)
JOIN (SELECT site_id, relation AS table_id, sampled_at FROM lock_samples WHERE NOT granted) AS w
    USING (site_id, table_id)
JOIN execution_flows USING (site_id, project_name)
WHERE platform = 'gp' AND schema_name = 'public'
  AND start_time >= 0 AND sampled_at >= epoch_ms(start_time) AND sampled_at < epoch_ms(end_time)
GROUP BY ALL
