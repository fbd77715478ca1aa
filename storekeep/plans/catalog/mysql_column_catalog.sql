SELECT site_id, table_name, ordinal AS integer_idx, coalesce(table_comment, '') AS tbl_comment,
       lower(column_name) AS column_name, column_type AS column_type_name, column_comment
FROM {{listed_tables}} AS t JOIN catalog_columns USING (table_id)
WHERE platform = 'mysql' AND schema_name = 'front' AND list_contains(lists, 'mysql_allow')
