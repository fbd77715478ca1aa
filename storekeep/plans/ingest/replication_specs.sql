SELECT site_id, table_name, count(*) AS column_count,
       string_agg(column_name, ',' ORDER BY ordinal) AS reader_columns,
       string_agg('"' || replace(column_name, '"', '""') || '"', ',' ORDER BY ordinal) AS writer_columns,
       to_json({
           "table": table_name,
           "columns": list(column_name ORDER BY ordinal),
           before_load: 'TRUNCATE TABLE "' || replace(table_name, '"', '""') || '"',
           write_mode: 'insert',
           error_limit: {records: 0, share: 0.02}})::VARCHAR AS spec
FROM catalog_tables JOIN catalog_columns USING (table_id)
WHERE platform = 'mysql' AND schema_name = 'front'
GROUP BY site_id, table_name
