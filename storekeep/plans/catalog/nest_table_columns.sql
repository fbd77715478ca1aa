SELECT table_id, site_id, platform, schema_name, table_name, coalesce(table_comment, '') AS tbl_comment,
       list(struct_pack(ordinal, column_name, column_type, column_comment) ORDER BY ordinal) AS column_list
FROM catalog_tables JOIN catalog_columns USING (table_id)
WHERE ordinal >= 0
GROUP BY ALL
