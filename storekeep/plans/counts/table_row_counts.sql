SELECT 'execution_flows' AS table_name, count(*) AS table_cnt FROM execution_flows
UNION ALL SELECT 'job_logs', count(*) FROM job_logs
UNION ALL SELECT 'scheduler_replies', count(*) FROM scheduler_replies
UNION ALL SELECT 'catalog_tables', count(*) FROM catalog_tables
UNION ALL SELECT 'catalog_columns', count(*) FROM catalog_columns
UNION ALL SELECT 'dictionary_rows', count(*) FROM dictionary_rows
UNION ALL SELECT 'name_lists', count(*) FROM name_lists
UNION ALL SELECT 'count_history', count(*) FROM count_history
UNION ALL SELECT 'data_grow_info', count(*) FROM data_grow_info
UNION ALL SELECT 'lock_samples', count(*) FROM lock_samples
UNION ALL SELECT 'session_samples', count(*) FROM session_samples
UNION ALL SELECT 'backup_files', count(*) FROM backup_files
