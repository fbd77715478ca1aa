WITH entries AS {{script_entries}}
SELECT site_id, table_name, row_number() OVER (PARTITION BY site_id, table_name ORDER BY ordinal)::INT AS line_no,
       platform AS origin, column_name,
       CASE platform WHEN 'gp'
            THEN column_type.replace('numeric', 'NUMBER').replace('character varying', 'VARCHAR')
                            .replace('date', 'DATE')
            ELSE column_type END AS column_type,
       column_comment
FROM entries LEFT JOIN catalog_columns USING (table_id)
WHERE platform = 'hive' OR (ordinal > 0 AND column_comment IS NOT NULL)
UNION ALL
SELECT site_id, table_name, generate_subscripts(sheet_columns, 1)::INT, 'kept', unnest(sheet_columns, recursive := true)
FROM entries WHERE table_id IS NULL
