SELECT site_id, table_name,
       1 + row_number() OVER (
           PARTITION BY site_id
           ORDER BY list_position(['ods', 'dwd', 'dim', 'dws', 'dm', 'app', 'tmp'], layer), table_name) AS row_no,
       layer, coalesce(table_comment, '') AS table_comment, column_count,
       layer || '_' || sha256(table_name)[:8] AS serial_number,
       format('=HYPERLINK("#''{}''!A1", "{}")', serial_number, table_name) AS name_cell
FROM {{listed_tables}} AS t
JOIN (SELECT table_id, count(*) AS column_count FROM catalog_columns GROUP BY table_id) AS c USING (table_id)
WHERE platform = 'mysql' AND schema_name = 'front' AND list_contains(lists, 'mysql_allow')
