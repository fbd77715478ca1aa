WITH definitions AS (
    SELECT table_id, string_agg(concat(
        '`', replace(column_name, '`', '``'), '` ', column_type,
        CASE WHEN not_null THEN ' NOT NULL' END,
        ' DEFAULT ''' || regexp_replace(column_default, '[''\\]', '\0\0', 'g') || '''',
        ' COMMENT ''' || regexp_replace(nullif(column_comment, ''), '[''\\]', '\0\0', 'g') || ''''
    ), ', ' ORDER BY ordinal) AS body
    FROM catalog_columns GROUP BY table_id
)
SELECT site_id, table_name, row_number() OVER (PARTITION BY site_id ORDER BY table_name) AS dump_no,
       concat('CREATE TABLE `', replace(table_name, '`', '``'), '` (', body, ')',
              ' COMMENT=''' || regexp_replace(nullif(table_comment, ''), '[''\\]', '\0\0', 'g') || '''') AS ddl
FROM catalog_tables JOIN definitions USING (table_id)
WHERE platform = 'mysql' AND schema_name = 'front'
