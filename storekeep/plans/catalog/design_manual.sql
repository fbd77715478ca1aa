SELECT site_id, table_name, ordinal,
       '1.' || dense_rank() OVER (PARTITION BY site_id ORDER BY table_name) AS section_no,
       concat(table_name, ' ', table_comment) AS heading,
       column_name, column_type, allow_null, default_value, column_comment
FROM {{listed_tables}} AS t JOIN {{column_specification}} AS c USING (site_id, table_name)
WHERE platform = 'gp' AND schema_name = 'public' AND NOT list_contains(lists, 'manual_deny')
