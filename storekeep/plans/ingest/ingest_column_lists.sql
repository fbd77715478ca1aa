SELECT site_id, table_name, 'ods_' || table_name || '_dd_f' AS ods_table,
       string_agg(lower(column_name), ',' ORDER BY ordinal) AS reader_columns,
       string_agg(lower(column_name) || CASE data_type WHEN 'int' THEN ' int' ELSE ' string' END, ',' ORDER BY ordinal)
           || ',data_create_time string,data_last_upd_time string' AS writer_columns
FROM {{listed_tables}} AS t JOIN catalog_columns USING (table_id)
WHERE platform = 'mysql' AND schema_name = 'front' AND NOT list_contains(lists, 'ingest_deny')
GROUP BY site_id, table_name
