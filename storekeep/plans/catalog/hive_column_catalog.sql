SELECT t.site_id, row_number() OVER (PARTITION BY t.site_id ORDER BY layer_rank, t.table_name, ordinal) AS line_no,
       layer, layer_rank, t.table_name, coalesce(table_comment, '') AS tbl_comment,
       column_name, column_type AS column_type_name, column_comment, ordinal AS integer_idx
FROM catalog_tables t JOIN {{table_layer}} AS layers USING (table_id) LEFT JOIN catalog_columns USING (table_id)
WHERE t.platform = 'hive' AND t.schema_name = 'dw'
