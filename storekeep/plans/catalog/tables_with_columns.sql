SELECT table_id, site_id, table_name, table_comment
FROM catalog_tables SEMI JOIN catalog_columns USING (table_id)
WHERE platform = 'mysql' AND schema_name = 'front'
