SELECT site_id, table_name, ordinal, upper(column_name) AS column_name,
       upper(column_type.replace('numeric', 'number').replace('character varying', 'varchar')) AS column_type,
       CASE WHEN not_null THEN '' ELSE 'Y' END AS allow_null,
       CASE WHEN column_default IS NULL OR starts_with(column_default, 'nextval') THEN ''
            WHEN contains(column_default, 'now') THEN 'now' ELSE column_default END AS default_value,
       column_comment
FROM catalog_tables JOIN catalog_columns USING (table_id)
WHERE platform = 'gp' AND schema_name = 'public' AND ordinal > 0 AND column_comment IS NOT NULL
