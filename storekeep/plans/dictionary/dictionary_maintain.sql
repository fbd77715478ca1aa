WITH kept AS (
    SELECT site_id, table_name, row_no, coalesce(layer, split_part(serial_number, '_', 1), '') AS layer, table_type,
           CASE WHEN table_id IS NULL THEN table_comment ELSE coalesce(live_comment, '') END AS table_comment,
           false AS is_new
    FROM {{script_entries}}
), added AS (
    SELECT m.site_id, m.table_name,
           (SELECT max(row_no) FROM kept WHERE kept.site_id = m.site_id AND kept.layer = m.layer) AS row_no,
           layer, CASE source WHEN 'gp' THEN 'GP' ELSE 'Hive' END, coalesce(table_comment, ''), true
    FROM {{missing_tables}} AS m JOIN catalog_tables USING (table_id)
)
SELECT site_id, table_name,
       1 + row_number() OVER (
           PARTITION BY site_id
           ORDER BY row_no NULLS LAST, is_new, list_position(['ods', 'dwd', 'dim', 'dws', 'dm', 'app', 'tmp'], layer),
                    table_name) AS new_row_no,
       layer, table_type, table_comment, is_new
FROM (FROM kept UNION ALL FROM added)
