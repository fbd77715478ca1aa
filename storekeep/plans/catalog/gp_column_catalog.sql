SELECT site_id, table_name, ordinal - 1 AS integer_idx, coalesce(table_comment, '') AS tbl_comment, column_name,
       column_type.replace('numeric', 'NUMBER').replace('character varying', 'VARCHAR').replace('date', 'DATE')
           AS column_type_name,
       column_comment
FROM catalog_tables JOIN catalog_columns USING (table_id)
WHERE platform = 'gp' AND schema_name = 'public' AND ordinal > 0 AND column_comment IS NOT NULL
