WITH mysql AS (
    SELECT site_id, 'mysql' AS platform, table_schema AS schema_name, table_name, t.table_comment,
           c.ordinal_position AS ordinal, c.column_name, c.data_type, c.column_type, c.is_nullable = 'NO' AS not_null,
           c.column_default, c.column_comment, c.system_table IS NOT NULL AS is_column
    FROM (FROM mysql_system_rows WHERE system_table = 'TABLES' AND table_type IS DISTINCT FROM 'VIEW') t
    LEFT JOIN (FROM mysql_system_rows WHERE system_table = 'COLUMNS') c USING (site_id, table_schema, table_name)
), hive AS (
    SELECT t.site_id, 'hive', d.name, t.tbl_name, p.param_value, c.integer_idx, c.column_name,
           regexp_replace(c.type_name, '(?s)<.*|\([^)]*\)', '', 'g'), c.type_name, NULL, NULL, c.comment,
           c.system_table IS NOT NULL
    FROM hive_system_rows t
    JOIN hive_system_rows d ON d.system_table = 'DBS' AND d.site_id = t.site_id AND d.db_id = t.db_id
    LEFT JOIN (FROM hive_system_rows WHERE system_table = 'TABLE_PARAMS' AND param_key = 'comment') p
           ON p.site_id = t.site_id AND p.tbl_id = t.tbl_id
    LEFT JOIN (FROM hive_system_rows WHERE system_table = 'SDS') s ON s.site_id = t.site_id AND s.sd_id = t.sd_id
    LEFT JOIN (FROM hive_system_rows WHERE system_table = 'COLUMNS_V2') c ON c.site_id = s.site_id AND c.cd_id = s.cd_id
    WHERE t.system_table = 'TBLS' AND t.tbl_type IS DISTINCT FROM 'VIRTUAL_VIEW'
), comments AS (
    FROM gp_system_rows WHERE system_table = 'pg_description'
), gp AS (
    SELECT t.site_id, 'gp', n.nspname, t.relname, td.description, c.attnum, c.attname,
           regexp_replace(c.type_name, '(?s)<.*|\([^)]*\)', '', 'g'), c.type_name, c.attnotnull, NULL, cd.description,
           c.system_table IS NOT NULL
    FROM gp_system_rows t
    JOIN gp_system_rows n ON n.system_table = 'pg_namespace' AND n.site_id = t.site_id AND n.oid = t.relnamespace
    LEFT JOIN comments td ON td.site_id = t.site_id AND td.objoid = t.oid AND td.objsubid = 0
    LEFT JOIN (FROM gp_system_rows WHERE system_table = 'pg_attribute' AND attisdropped IS NOT TRUE) c
           ON c.site_id = t.site_id AND c.attrelid = t.oid
    LEFT JOIN comments cd ON cd.site_id = t.site_id AND cd.objoid = t.oid AND cd.objsubid = c.attnum
    WHERE t.system_table = 'pg_class' AND t.relkind IN ('r', 'p')
)
-- Where a dump contradicts itself, the greatest comment of a table and the greatest row of a column stand.
SELECT * EXCLUDE (is_column)
    REPLACE (max(table_comment) OVER (PARTITION BY site_id, platform, schema_name, table_name) AS table_comment)
FROM (FROM mysql UNION ALL FROM hive UNION ALL FROM gp)
WHERE schema_name IS NOT NULL AND table_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY site_id, platform, schema_name, table_name, ordinal
    ORDER BY column_name DESC, data_type DESC, column_type DESC, not_null DESC, column_default DESC, column_comment DESC
) = 1 AND (is_column OR NOT bool_or(is_column) OVER (PARTITION BY site_id, platform, schema_name, table_name))
